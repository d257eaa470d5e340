"""Test the corpus pipeline and CLI on synthetic documents."""

from random import Random

import corpus_pipeline
from spendwatch.llm.__main__ import main
from spendwatch.llm.pieces import decode_pieces
from tests.llm.corpus import (
    column,
    make_documents_df,
    generate_text,
    collect_sorted_records,
)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    rng = Random(29)
    first_body, footer, second_body, benchmark_item = (
        generate_text(rng, 60) for _ in range(4)
    )
    texts = [
        f"{first_body}\n{footer}",
        "12345 !!!",
        f"{second_body}\n{footer}",
        f"{first_body}\n{footer}",
        second_body.upper(),
        f"{generate_text(rng, 40)} {benchmark_item}",
    ]
    (folder / "documents").write_rows(
        make_documents_df(spark, texts, lang=["one"] * len(texts))
    )
    (folder / "benchmark").write_rows(
        make_documents_df(spark, [benchmark_item]).toDF("item_id", "text")
    )
    rows = collect_sorted_records(
        decode_pieces(corpus_pipeline.run(spark, folder.path))
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (0, texts[0]),
        (2, second_body),
    ]


def test_cli_runs_job(spark, folder):
    (folder / "documents").write_rows(make_documents_df(spark, ["two words", None]))
    main(["document_quality", folder.path, (folder / "report").path])
    assert column(spark.read.parquet((folder / "report").path), "n_words") == [2, 0]
