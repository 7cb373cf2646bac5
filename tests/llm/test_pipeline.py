"""End-to-end tests for the documents-to-token-files pipeline. All texts, including the insults, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from orderlake.sources.scratch import materialize
from tests.llm.support import TextGenerator, with_conflicting_columns
from tests.support.frames import create_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        with_conflicting_columns(
            create_df(spark, schema, tables.get(name, []))
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the columns and row counts per doc_id for the input and for each stage's output."""
    generator = TextGenerator()
    texts = [generator.text(60) for _ in range(200)]
    benchmark_text = generator.text(20)
    texts[:20] = [
        f"{text} {' '.join(generator.sample(['idiot', 'stupid', 'scum', 'crap'], 3))}"
        for text in texts[:20]
    ]
    texts[21:27] = (
        texts[20],
        generator.edited(texts[20], 1),
        f"{texts[23]} {benchmark_text}",
        None,
        "",
        generator.text(20_000),
    )
    rows = [
        {"doc_id": n, "text": text, "source": "web" if n < 170 else None}
        for n, text in enumerate(texts)
    ]
    rows += [rows[30], {"text": "no id"}]
    labels = [(n, int(n < 20)) for n in range(0, 200, 2)]
    tables = {"documents": rows, "labels": labels, "benchmark": [(0, benchmark_text)]}
    folder = write_tables(spark, tmp_path_factory.mktemp("tables"), **tables)

    results = {"input": spark.read.parquet(f"{folder}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, list(results.values())[-1], folder))
    return {
        name: (df.columns, Counter(row.doc_id for row in df.collect()))
        for name, df in results.items()
    }


def test_each_filter_drops_only_expected_documents(stages):
    input_ids, non_toxic_ids, deduplicated_ids, decontaminated_ids = (
        ids for _, ids in list(stages.values())[:4]
    )
    assert input_ids - non_toxic_ids == Counter(range(20))
    assert non_toxic_ids - deduplicated_ids == Counter([21, 22, 30, None])
    assert deduplicated_ids - decontaminated_ids == Counter([23])


def test_mixture_upsamples_small_source_and_is_fully_written(stages):
    decontaminated_ids, mixed_ids, written_ids = (
        ids for _, ids in list(stages.values())[3:]
    )
    assert mixed_ids.keys() < decontaminated_ids.keys() and written_ids == mixed_ids
    assert all((count > 1) == (doc_id >= 170) for doc_id, count in mixed_ids.items())


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(columns) for columns, _ in list(stages.values())[:-1]}) == 1


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.OUTPUT_SETTING, str(tmp_path / "tokens"))
    assert corpus_pipeline.run(session, write_tables(session, tmp_path)).collect() == []
    assert (tmp_path / "tokens" / "manifest").exists()
