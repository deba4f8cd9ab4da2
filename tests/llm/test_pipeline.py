"""End-to-end pipeline tests on a corpus with injected rows for each stage to drop."""

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from roomtide.llm.corpus import read_table
from tests.llm.support import collect_rows


def write_corpus(folder, texts: list, items: list) -> str:
    tables = [("documents", "doc_id", texts), ("benchmark", "item_id", items)]
    for table, id_column, values in tables:
        rows = [
            {id_column: n, "text": text, "lang": "en", "score": "mine"}
            for n, text in values
        ]
        columns = [(name, pa.string()) for name in ("text", "lang", "score")]
        schema = pa.schema([(id_column, pa.int64()), *columns])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_rows(spark, sample_dir, tmp_path, out_dir):
    english_rows = (
        read_table(spark, sample_dir, "documents").filter("lang = 'en'").collect()
    )
    words = list(
        dict.fromkeys(
            w for row in english_rows for w in row.text.split() if w.isalpha()
        )
    )
    clean_rows = [(n, " ".join(words[100 * n : 100 * n + 100])) for n in range(30)]
    benchmark_text = " ".join(words[-30:])
    injected_rows = [
        *[(40, None), (41, "12345"), clean_rows[5], (42, clean_rows[0][1].upper())],
        *[
            (43, f"{clean_rows[1][1]} the"),
            (44, f"{' '.join(words[-90:-40])} {benchmark_text}"),
        ],
    ]
    packed_df = run(
        spark,
        write_corpus(tmp_path, clean_rows + injected_rows, [(0, benchmark_text)]),
        out_dir,
    )

    remaining_ids = sorted(doc_id for doc_id, _ in clean_rows + injected_rows)
    for (stage_name, _), dropped_ids in zip(STAGES, [[40, 41], [0, 5], [43], [44]]):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = read_table(spark, out_dir, stage_name)
        assert stage_df.columns == ["doc_id", "text", "lang", "score"]
        assert collect_rows(stage_df, "doc_id") == [
            (doc_id,) for doc_id in remaining_ids
        ]
    assert collect_rows(packed_df.select("doc_id").distinct()) == [
        (doc_id,) for doc_id in remaining_ids
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [])).collect() == []
