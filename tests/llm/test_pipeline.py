from collections import Counter

import corpus_pipeline
from tests.llm.test_jaccard_join import brute_force_jaccard_classes
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from wayside.llm.bpe import load_codec


def test_each_stage_consumes_previous_stage_output(spark, small_data, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(collect_tuples(docs.select("doc_id", "text")))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, small_data)
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs

    dropped_ids = {doc_id for doc_id, _ in set(raw) - set(non_toxic)}
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in dropped_ids)
        for row in read_stored_rows(small_data, "labels")
    )
    assert confusion_matrix[1, True] > 3 * confusion_matrix[1, False]
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]

    assert_same_rows(
        exact_deduped,
        {
            text.encode().lower(): (doc_id, text) for doc_id, text in sorted(non_toxic)
        }.values(),
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        {row[1] for row in brute_force_jaccard_classes(exact_deduped)}
    )
    assert set(mixed) <= set(near_deduped)
    assert set(Counter(mixed).values()) == {1, 2}
    assert_same_rows(result.select("doc_id", load_codec().decode("ids")), mixed)
    assert all(
        row["round_trips"] for row in collect_dicts(result.select("round_trips"))
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "a text without an id", "en", None, 20),
        *[(3, "a row that repeats", None, "b", 18)] * 3,
        (4, long_text, "en", "a", None),
        (5, long_text + " more", "en", "a", 1),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.selectExpr("*", "1 AS ids").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(collect_tuples(result.select("doc_id", "round_trips"))) == {
        (None, True),
        (3, True),
        (4, True),
    }
