from pyspark.sql.functions import length

import corpus_pipeline
from tallyforge.sources.scratch import materialise, create_small_dataframe
from tests.llm.corpus import (
    assert_valid_packing,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_inputs(spark, data_dir, rows, labels):
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = with_conflicting_columns(
        docs_df, *"row key kept n_words repeats score length".split()
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # Synthetic documents: "snarfwit" simulates an insult; pipes between words simulate low quality.
    clean = {n: generate_prose(n, 80) for n in range(300)} | {
        300: generate_prose(300, 20_000)
    }
    low_quality = {
        n: generate_prose(n, 80).replace(" ", " | ") for n in range(400, 420)
    } | {420: None, 421: ""}
    toxic = {n: f"{generate_prose(n, 80)} snarfwit" for n in range(500, 530)}
    duplicates = {600: clean[0], 601: f"{clean[1]} more"}
    overlapping = {
        700: f"{generate_prose(700, 80)}[{clean[2][50:400]}]",
        701: clean[300][1000:2000],
    }
    texts = clean | low_quality | toxic | duplicates | overlapping
    rows = [(n, text, "en" if n != 5 else None, None) for n, text in texts.items()]
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in clean | low_quality | toxic
        if n % 10
    ]
    docs_df = write_inputs(spark, tmp_path, [*rows, rows[3]], labels)

    input_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, duplicates, [701]]
    ):
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)), name)
        expected_ids -= set(removed_ids)
        assert docs_df.dtypes == input_dtypes
        assert {row["doc_id"] for row in collect_rows(docs_df)} == expected_ids, name
    output_rows = collect_rows(docs_df, "doc_id")
    assert [row["text"] for row in output_rows] == [
        *clean.values(),
        f"{generate_prose(700, 80)}[]",
    ]
    for row in output_rows:
        assert row["n_chars"] == len(row["text"])
        assert {row[name] for name, _ in input_dtypes[5:]} == {str(row["doc_id"])}
    pieces = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)))
    assert {piece["doc_id"] for piece in pieces} == expected_ids
    assert_valid_packing(pieces, 2048)


def test_empty_input(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
