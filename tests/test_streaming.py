"""Tests that streaming results match batch results regardless of input batching, ordering or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from blotter.queries.statements import statement
from blotter.scratch import new_scratch_location
from blotter.sources import files
from blotter.sources.inputs import SCHEMAS, get_input_location
from blotter.streaming import changes, pages
from blotter.streaming.runner import await_all, read_landing
from tests.builders import (
    make_change,
    make_page,
    make_feed_record,
    settings,
    stopped_before_publishing,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, to_multiset

# Query name -> (streaming job, output table, last table written in each micro-batch).
UPSERT_STREAMS = {
    "stream_incremental_merge": (
        changes.maintain_fact,
        changes.LIVE_FACT,
        changes.LIVE_FACT,
    ),
    "stream_daily_category_counts": (
        changes.maintain_daily_counts,
        changes.DAILY_COUNTS,
        changes.COUNTED_INCIDENTS,
    ),
    "stream_quality_monitor": (
        changes.maintain_quality_report,
        changes.QUALITY_BY_DAY,
        changes.QUALITY_BY_DAY,
    ),
    "stream_incident_history": (
        changes.maintain_history,
        changes.LIVE_HISTORY,
        changes.LIVE_HISTORY,
    ),
}
# Query name -> (streaming job, output table, input table).
APPEND_STREAMS = {
    "stream_deduplicate_changes": (
        changes.maintain_versions,
        changes.VERSIONS,
        "incident_changes",
    ),
    "stream_pages_to_staging": (
        pages.maintain_staged_records,
        pages.STAGED_RECORDS,
        "feed_pages",
    ),
}


@pytest.fixture
def catch_up(spark, warehouse, awkward_tables, tmp_path):
    """Return a helper that lands selected thirds of a shuffled input table and runs a job, one file per micro-batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(job, *chunk_ids, source="incident_changes", fail_when="false"):
        input_table = pq.read_table(get_input_location(awkward_tables, source))
        shuffled_indices = random.Random(1).sample(
            range(len(input_table)), len(input_table)
        )
        for chunk_id in chunk_ids:
            pq.write_table(
                input_table.take(shuffled_indices[chunk_id::3]),
                landing_dir / f"{chunk_id}.parquet",
            )
        stream_df = read_landing(spark, str(landing_dir), SCHEMAS[source], max_files=1)
        with settings(shuffle_partitions=2):
            await_all(
                job(
                    warehouse,
                    stream_df.filter(
                        f"if({fail_when}, raise_error('task lost'), true)"
                    ),
                )
            )

    return run_stream


@pytest.mark.parametrize("query", UPSERT_STREAMS)
def test_upsert_stream_recovers_after_failure(
    catch_up, warehouse, awkward_tables, monkeypatch, query
):
    job, output_spec, last_written_spec = UPSERT_STREAMS[query]
    scratch_dir = new_scratch_location(warehouse.spark, "unused").rpartition("/")[0]
    scratch_entries_before = files.list_names(warehouse.spark, scratch_dir)
    with stopped_before_publishing(last_written_spec, after=1):
        catch_up(job, 0, 1)
    catch_up(job)
    # Fail after the rows are published, but before Spark commits the micro-batch to its checkpoint.
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="division by zero"
    ):
        patcher.setattr("blotter.warehouse.Table.register", lambda table: 1 / 0)
        catch_up(job, 2)
    catch_up(job)

    assert files.list_names(warehouse.spark, scratch_dir) == scratch_entries_before
    result_df = warehouse.read(output_spec)
    assert_matches_sql(
        result_df.drop("change_id") if "history" in query else result_df,
        statement(query),
        awkward_tables,
    )


@pytest.mark.parametrize("query", APPEND_STREAMS)
def test_append_stream_recovers_after_failure(
    catch_up, warehouse, awkward_tables, query
):
    job, output_spec, source = APPEND_STREAMS[query]
    with pytest.raises(Exception, match="task lost"):
        catch_up(
            job,
            0,
            1,
            source=source,
            fail_when="_metadata.file_name = '1.parquet' AND _metadata.row_index > 5",
        )
    catch_up(job, 2, source=source)
    assert_matches_sql(warehouse.read(output_spec), statement(query), awkward_tables)
    catalog_df = warehouse.spark.table(warehouse.catalog_name(output_spec.name))
    assert catalog_df.count() == warehouse.read(output_spec).count()


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, catch_up, warehouse
):
    catch_up(changes.maintain_versions, 0)
    offset_log = files.read_text(
        spark, f"{warehouse.table(changes.VERSIONS).location}/checkpoint/offsets/0"
    )
    assert "RocksDBStateStoreProvider" in offset_log
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_daily_counts_use_latest_category_of_corrected_incident(
    spark, warehouse, tmp_path
):
    versions = [
        ("2026-01-02", "theft", "theft"),
        ("2026-01-03", "fraud", "fraud"),
        ("2026-01-01", "arson", "fraud"),
    ]
    for change_id, (updated_at, category, expected) in enumerate(versions):
        change = make_change(change_id, 1, "a", updated_at, offense_category=category)
        write_parquet_file(
            tmp_path / "landing" / f"{change_id}.parquet", "incident_changes", change
        )
        stream_df = read_landing(
            spark, str(tmp_path / "landing"), SCHEMAS["incident_changes"]
        )
        await_all(changes.maintain_daily_counts(warehouse, stream_df))
        assert warehouse.read(changes.DAILY_COUNTS).drop("offense_date").collect() == [
            (expected, 1)
        ]


def test_invalid_pages_are_quarantined_with_raw_body(spark, warehouse, tmp_path):
    rows = [
        make_page("a", 1, 0, [make_feed_record("1")]),
        make_page("a", 1, 2, "[{"),
        make_page("a", 1, 4, "[]", status=500),
    ]
    stream_df = read_landing(
        spark,
        write_parquet_file(tmp_path / "pages.parquet", "feed_pages", *rows),
        SCHEMAS["feed_pages"],
    )
    await_all(pages.maintain_staged_records(warehouse, stream_df))
    assert to_multiset(
        warehouse.read(pages.UNUSABLE_PAGES).select("page_offset", "body")
    ) == to_multiset([(2, "[{"), (4, "[]")])
