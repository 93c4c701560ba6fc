"""Check corpus queries against their SQL equivalents, using generated tables with added duplicates and nulls."""

from cohortloom.llm import queries, queries_sql
from tests.support import assert_matches_sql


def test_archive_round_trip_matches_sql(spark, small_dir, tmp_path):
    pages = queries.read(spark, small_dir, "pages")
    duplicates = pages.selectExpr(
        "500 - page_id * 1000 AS page_id",
        "url",
        "if(page_id % 9 > 0, html, null) AS html",
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        queries.archive_round_trip(spark, str(tmp_path)),
        queries_sql.ARCHIVED_RECORDS,
        tmp_path,
    )


def test_line_frequency_verdicts_match_sql(spark, small_dir, tmp_path):
    docs = queries.read(spark, small_dir)
    two_host_docs = docs.selectExpr(
        "doc_id",
        "if(doc_id > 3, text, null) AS text",
        "if(doc_id > 50, 'a', null) AS source",
    )
    two_host_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.line_frequency_verdicts(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.LINE_FREQUENCY_VERDICTS, tmp_path)
