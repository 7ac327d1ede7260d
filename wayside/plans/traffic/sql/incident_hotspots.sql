WITH RECURSIVE located AS (
    SELECT incident_id, radians(lat::DOUBLE) AS phi, radians(lon::DOUBLE) AS lam
    FROM incidents
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), near AS MATERIALIZED (
    SELECT a.incident_id, b.incident_id AS other
    FROM located a JOIN located b ON b.phi BETWEEN a.phi - 101 / 6371000 AND a.phi + 101 / 6371000
    WHERE pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
        <= pow(sin(100 / 6371000 / 2), 2)
), core AS MATERIALIZED (
    SELECT incident_id FROM near GROUP BY incident_id HAVING count(*) >= 5
), reached(incident_id, origin) AS (
    SELECT incident_id, incident_id FROM core
    UNION
    SELECT near.incident_id, origin
    FROM reached JOIN near ON near.other = reached.incident_id JOIN core ON core.incident_id = near.incident_id
), named AS (
    SELECT incident_id AS other, min(origin) AS hotspot_id FROM reached GROUP BY incident_id
), assigned AS (
    SELECT incident_id, count(*) >= 5 AS is_core, min(hotspot_id) AS hotspot_id
    FROM near LEFT JOIN named USING (other)
    GROUP BY incident_id
)
SELECT *, nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_incidents
FROM assigned
