"""The corpus jobs as on a large cluster: rows dealt differently, failing tasks, no broadcasts."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from gridframe.llm import queries, tables
from gridframe.llm.queries import read_table
from tests.support import collect_sorted_rows

# The pipeline runs the five operators that are not named here.
JOBS = [
    corpus_pipeline.run,
    queries.scan_secrets,
    queries.find_personal_data,
    queries.score_likelihood,
    queries.judge_quality,
    queries.score_toxicity,
]


def approx_row(row):
    return tuple(
        pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_failed_tasks_and_shuffle_joins_change_no_result(
    spark, corpus, settings, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, corpus.folder))
    retries = spark.sparkContext.accumulator(0)

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task fails on purpose, after it has passed its rows on")
        retries.add(1)

    def read_unreliably(spark, data_dir, name):
        dealt = tables.staged(read_table(spark, data_dir, name).repartition(3), name)
        return dealt.mapInArrow(fail_once, dealt.schema)

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    for module in (queries, corpus_pipeline):
        monkeypatch.setattr(module, "read_table", read_unreliably)

    assert collect_sorted_rows(job(spark, corpus.folder)) == [
        approx_row(row) for row in expected
    ]
    assert retries.value > 0
