"""End-to-end tests for the corpus pipeline. The documents and the toxic term are synthetic."""

import corpus_pipeline
from clicksieve.sources.tables import get_table_path
from tests.builders import make_df
from tests.llm.corpora import (
    TextGenerator,
    collect_checked_rows,
    add_conflicting_columns,
)


def write_corpus(spark, data_dir, docs=(), labels=(), benchmark_items=()) -> str:
    rows = [(doc_id, text, "web", len(text or "")) for doc_id, text in docs]
    tables = {
        "documents": add_conflicting_columns(
            make_df(
                spark, "doc_id long, text string, source string, n_chars long", rows
            ),
            "score",
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", list(enumerate(benchmark_items))
        ),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(str(data_dir), name))
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    generator = TextGenerator()
    clean_docs = dict(
        enumerate(
            [
                *generator.lines(80, words=40),
                generator.words(3000),
                "\n".join(generator.lines(40)),
            ]
        )
    )
    toxic_docs = {
        100 + i: f"{generator.words(10)} snorfhead {generator.words(10)}"
        for i in range(20)
    }
    benchmark_item = generator.words(15)
    dirty_docs = [
        (200, generator.edited(clean_docs[80], 1)),
        (201, clean_docs[81]),
        (202, f"{generator.words(30)} {benchmark_item}"),
        (None, clean_docs[0]),
    ]
    dirty_docs += [
        (1, clean_docs[1]),
        (203, None),
        (204, ""),
        (205, f"{generator.words(200)}\n{clean_docs[81]}"),
    ]
    labels = [
        (doc_id, int(doc_id in toxic_docs)) for doc_id in [*range(70), *range(100, 115)]
    ]

    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_docs.items(), *toxic_docs.items(), *dirty_docs],
        labels,
        [benchmark_item],
    )
    mixed_df = corpus_pipeline.run(spark, data_dir)
    rows = collect_checked_rows(mixed_df, "doc_id", "copy", "text", "n_chars", "score")
    texts = {doc_id: text for doc_id, _, text, _, _ in rows}
    assert texts.keys() == {*clean_docs, 205} and clean_docs.items() <= texts.items()
    assert texts[205].count("\n") < 10
    assert all(
        copy <= 2 and n_chars == len(text) and score == "mine"
        for _, copy, text, n_chars, score in rows
    )
    assert (
        len({row[:2] for row in rows}) == len(rows)
        and abs(len(rows) - 1.5 * len(texts)) < 1
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
