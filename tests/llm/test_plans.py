"""Check the corpus jobs' physical plans, including staged writes, for disallowed operators."""

import re

import pytest

from hearthledger.llm import jobs
from tests.compare import UNSCALABLE_NODES, get_physical_plan

JVM_ONLY_JOBS = [jobs.chat_transcripts, jobs.shard_manifest]
PYTHON_UDF_JOBS = [
    jobs.quality_scores,
    jobs.benchmark_leaks,
    jobs.target_likeness,
    jobs.repeated_passages,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
]


@pytest.mark.parametrize("job", JVM_ONLY_JOBS + PYTHON_UDF_JOBS)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    spark, data_dir, written_plans, job
):
    result_df = job(spark, str(data_dir / "sf0.001"))
    plans = "\n".join([*written_plans, get_physical_plan(result_df)])
    assert UNSCALABLE_NODES.findall(plans) == []
    assert bool(re.search("Python|Pandas|Arrow|ExistingRDD", plans)) == (
        job in PYTHON_UDF_JOBS
    )
