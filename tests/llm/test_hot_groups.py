"""Data skew tests: when a third of all rows share the same text, source and host, no task receives them all."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string, lit, replace

from shelfcast.llm import jobs
from shelfcast.llm.sharding import BalanceConfig, assign_shards
from tests.llm.samples import documents, prose
from tests.test_skew import SKEW_SETTINGS

ROWS = 9_000
# Three quarters of the hot key's rows. An even split is 1 / 16, but several sort ranges may hash to the same task.
MAX_TASK_SHARE = 0.75 / 3


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    # The password is a dummy test value.
    duplicate_text = f"{prose('common', 24)} password=q8Zr4Lm2Xv7Tn1Bw"
    rows = [
        (n, prose(n, 24), f"site {n % 200}") if n % 3 else (n, duplicate_text, "hot")
        for n in range(ROWS)
    ]
    docs_df = documents(spark, rows, partitions=16)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    url = format_string(
        "https://%s.example/%d", replace("source", lit(" ")), "doc_id"
    ).alias("url")
    html = format_string("<nav>Home</nav><article><p>%s</p></article>", "text").alias(
        "html"
    )
    docs_df.select(col("doc_id").alias("page_id"), url, html).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    spark.createDataFrame(
        [(0, duplicate_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.balanced_shards,
        jobs.benchmark_leaks,
        jobs.duplicate_groups,
        jobs.page_articles,
        jobs.secret_spans,
        jobs.source_mix,
        jobs.token_export,
    ],
)
def test_job_distributes_hot_key_across_tasks(
    spark, configure, crowded_dir, plans, job
):
    configure(SKEW_SETTINGS)
    assert len(job(spark, crowded_dir).toArrow()) == ROWS
    assert plans.largest_task_share(ROWS // 9) < MAX_TASK_SHARE


def test_assign_shards_distributes_hub_page_links_across_tasks(
    spark, configure, crowded_dir, plans
):
    configure(SKEW_SETTINGS)
    links_df = spark.range(ROWS).selectExpr(
        "if(id % 2 = 0, id, 1) AS citing", "if(id % 2 = 0, 1, id) AS cited"
    )
    assert (
        assign_shards(
            jobs.read(spark, crowded_dir, "documents"),
            links_df,
            BalanceConfig(max_rounds=1),
        ).count()
        == ROWS
    )
    assert plans.largest_task_share(ROWS // 9) < MAX_TASK_SHARE
