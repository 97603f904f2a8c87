"""Jobs that load, look up and select rows, against SQL over the same tables or plain Python."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from kiln.functions.text import tokenize
from kiln.jobs import comments, earnings, speech, training

JOBS = [
    (earnings.feature_target_table, earnings.FEATURE_TARGET_TABLE_SQL, "earnings"),
    (earnings.earnings_row_lookup, earnings.EARNINGS_ROW_LOOKUP_SQL, "earnings"),
    (earnings.earnings_csv_load, earnings.EARNINGS_CSV_LOAD_SQL, "earnings"),
    (training.training_run_health, training.TRAINING_RUN_HEALTH_SQL, "train_log"),
]


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize(("job", "sql", "table"), JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_same_rows_as_sql(spark, request, folder, job, sql, table):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    found = job(spark, base)
    wanted = con.execute(sql)
    assert found.columns == [d[0] for d in wanted.description]
    assert sorted(map(plain, found.collect()), key=repr) == sorted(map(plain, wanted.fetchall()), key=repr)


def test_position_outside_the_table(spark, tables):
    with pytest.raises(IndexError, match="outside the table"):
        earnings.earnings_row_lookup(spark, tables, [0, -1])


def test_comment_lengths(spark, tables):
    found = {r.comment_id: r for r in comments.comment_sequence_lengths(spark, tables).collect()}
    kept = comments.kept_comments(spark, tables).select("comment_id", F.size(tokenize("comment")).alias("n"))
    sizes = {r.comment_id: r.n for r in kept.collect()}
    assert {i: r.length for i, r in found.items()} == sizes
    ids = sorted(sizes)
    for start in range(0, len(ids), 8):
        batch = ids[start : start + 8]
        assert {(found[i].batch_id, found[i].padded_length) for i in batch} == {(start // 8, max(sizes[i] for i in batch))}


def test_emotion_subset(spark, tables):
    index = {r.path: r.emotion for r in speech.speech_clip_index(spark, tables).collect()}
    chosen = ("happy", "calm")
    found = speech.speech_emotion_subset(spark, tables, chosen).collect()
    assert {(r.path, r.emotion, r.label) for r in found} == {(p, e, chosen.index(e)) for p, e in index.items() if e in chosen}
    assert found
