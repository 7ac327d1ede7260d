-- Each type's share of the weighted incident total, in percent to one decimal with halves going up.
WITH totals AS (
    SELECT type, sum(total_incidents) AS part, sum(sum(total_incidents)) OVER () AS whole
    FROM ${incident_mix}
    WHERE type IS NOT NULL
    GROUP BY type
)
SELECT type, part::BIGINT AS total_incidents, ((2000 * part + whole) // (2 * whole))::DOUBLE / 10 AS share_pct
FROM totals
