"""Tests for storage write modes, idempotency and failure recovery."""

from __future__ import annotations

import csv
import os
import shutil
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from moodatlas.operators.documents import get_latest_results
from moodatlas.plans import collection, collection_sql, landing, landing_sql
from moodatlas.schemas import RESULTS
from moodatlas.sources import databases
from moodatlas.sources.csv_tables import open_batch_table, read_csv, write_csv
from moodatlas.sources.document_store import DocumentStore
from moodatlas.sources.link_table import LinkTable
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.tables import load_table
from tests.builders import DAY, NEXT_DAY, list_data_files, make_df, make_hit
from tests.comparison import assert_matches_sql, assert_rows

EXISTING_ROWS = [
    ("overall", "Chile", DAY, 0.1, 1),
    ("overall", "Niger", DAY, None, 0),
    ("russia", "Chile", DAY, 0.3, 3),
    ("overall", "Chile", NEXT_DAY, 0.4, 4),
    ("overall", ' Côte "Sud" ', None, 1 / 3, 5),
]
NEW_ROWS = [("overall", "Chile", DAY, 0.9, 9), ("overall", "Peru", DAY, 0.8, 8)]


@pytest.fixture
def store(spark, tmp_path):
    document_store = DocumentStore(spark, str(tmp_path / "store [a]"))
    document_store.overwrite(make_df(spark, EXISTING_ROWS, RESULTS))
    return document_store


@pytest.mark.parametrize(
    ("mode", "remaining"),
    [
        ("overwrite", []),
        ("append", EXISTING_ROWS),
        ("replace_dates", EXISTING_ROWS[3:]),
    ],
)
def test_write_modes(spark, tmp_path, store, mode, remaining):
    unrelated_file = tmp_path / "store [a]" / "_notes.txt"
    unrelated_file.write_text("not ours")
    store.write(make_df(spark, NEW_ROWS, RESULTS), mode)
    assert_rows(store.read(), NEW_ROWS + remaining)
    assert unrelated_file.exists()


def test_rejects_unknown_write_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="replace_dates"):
        DocumentStore(spark, str(tmp_path)).write(
            make_df(spark, NEW_ROWS, RESULTS), "merge"
        )


def test_overwriting_one_view_preserves_other_views(spark, store):
    store.overwrite(make_df(spark, NEW_ROWS, RESULTS), "overall")
    assert_rows(store.read("overall"), NEW_ROWS)
    assert_rows(store.read("russia"), EXISTING_ROWS[2:3])
    assert store.read("ukraine").isEmpty()


def test_replace_dates_with_empty_input_deletes_those_dates(spark, store):
    store.replace_dates(make_df(spark, [], RESULTS), [DAY, None])
    assert_rows(store.read(), EXISTING_ROWS[3:4])


def test_appended_result_is_latest_in_export(spark, store):
    store.write(make_df(spark, NEW_ROWS, RESULTS), "append")
    assert_rows(get_latest_results(store.export()), NEW_ROWS + EXISTING_ROWS[1:4])


def test_upsert_preserves_other_keys_and_is_idempotent(spark, store):
    updates_df = make_df(spark, NEW_ROWS, RESULTS)
    changes_df = store.upsert(updates_df).select("location", "change")
    assert_rows(changes_df, [("Chile", "updated"), ("Peru", "inserted")])
    assert {row.change for row in store.upsert(updates_df).collect()} == {"updated"}
    assert_rows(store.read(), NEW_ROWS + EXISTING_ROWS[1:])


@pytest.mark.parametrize("write", ["overwrite", "replace_groups"])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = PartitionedTable(spark, str(tmp_path), RESULTS, ("date",))
    table.overwrite(make_df(spark, EXISTING_ROWS, RESULTS))
    updates_df = make_df(spark, NEW_ROWS, RESULTS).repartition(2)
    count_expr = F.when(
        F.col("location") == "Peru", F.raise_error("made-up failure")
    ).otherwise(1)
    failing_df = updates_df.withColumn("count", count_expr.cast("bigint"))
    with pytest.raises(Exception, match="made-up failure"):
        if write == "overwrite":
            table.overwrite(failing_df)
        else:
            table.replace_groups(failing_df, updates_df.select("date", "location"))
    assert_rows(table.read(), EXISTING_ROWS)


@contextmanager
def dying_in_the_swap(partition: Path, elsewhere: Path) -> Iterator[None]:
    """Simulate a crash mid-swap, after ``partition`` has been moved out of its table."""

    def crash(*_):
        partition.rename(elsewhere)
        raise SystemExit

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(PartitionedTable, "_swap", crash)
        yield


@pytest.fixture
def torn_store(spark, tmp_path, store):
    with dying_in_the_swap(
        tmp_path / "store [a]" / f"view=overall/date={DAY}", tmp_path / "lost"
    ):
        store.upsert(make_df(spark, NEW_ROWS, RESULTS))
    return store


def test_upsert_interrupted_mid_swap_loses_no_documents(spark, torn_store):
    torn_store.upsert(make_df(spark, NEW_ROWS, RESULTS))
    assert_rows(torn_store.read(), NEW_ROWS + EXISTING_ROWS[1:])


def test_read_after_interrupted_merge_returns_all_rows(torn_store):
    assert_rows(torn_store.read(), NEW_ROWS + EXISTING_ROWS[1:])
    assert_rows(torn_store.read("russia"), EXISTING_ROWS[2:3])
    assert torn_store.export().select("doc_id").dropna().distinct().count() == 6


def test_document_ids_are_unique_in_write_order_and_stable_across_copies(
    spark, tmp_path, store
):
    for count in (20, 21, 22, 23):
        store.write(
            make_df(spark, [(*NEW_ROWS[0][:4], count), NEW_ROWS[1]], RESULTS), "append"
        )
    copy_dir = shutil.copytree(tmp_path / "store [a]", tmp_path / "copy")
    for file in list_data_files(copy_dir):
        os.utime(file, (1e9, 1e9))
    copied_df = DocumentStore(spark, str(copy_dir)).export()
    assert_rows(copied_df, store.export())
    assert copied_df.select("doc_id").distinct().count() == len(EXISTING_ROWS) + 8
    versions_df = copied_df.filter(
        f"view_name = 'overall' AND location = 'Chile' AND doc_date = '{DAY}'"
    )
    assert [row.post_count for row in versions_df.orderBy("doc_id").collect()] == [
        1,
        20,
        21,
        22,
        23,
    ]


def test_merge_recovery_does_not_revert_later_writes(spark, torn_store):
    torn_store.replace_dates(make_df(spark, [], RESULTS), [DAY])
    torn_store.write(make_df(spark, NEW_ROWS[:1], RESULTS), "append")
    assert_rows(torn_store.read(), NEW_ROWS[:1] + EXISTING_ROWS[3:])


def test_link_merge_interrupted_mid_swap_is_recovered_by_next_merge(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            [make_hit(1, "kept"), make_hit(2, "moved", day=NEXT_DAY)],
            "city_posts",
        )
    )
    with dying_in_the_swap(
        tmp_path / f"links/first_batch_date={DAY}", tmp_path / "lost"
    ):
        table.merge(make_df(spark, [make_hit(3, "moved")], "city_posts"))
    table.merge(make_df(spark, [make_hit(4, "new")], "city_posts"))
    links_df = table.read().select("link", "n_hits", "first_batch_date")
    assert_rows(links_df, [("kept", 1, DAY), ("moved", 2, DAY), ("new", 1, DAY)])


def test_retrying_failed_link_merge_counts_its_hits_once(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path))
    first_df, failed_df, other_df = (
        make_df(spark, [make_hit(seq, "a")], "city_posts") for seq in (1, 3, 2)
    )
    table.merge(first_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(PartitionedTable, "rewrite", lambda *_: sys.exit())
        table.merge(failed_df)
    for batch_df in (other_df, failed_df, failed_df):
        table.merge(batch_df)
    assert_rows(table.read().select("link", "ingest_seq", "n_hits"), [("a", 3, 3)])


def test_completed_merge_cleans_up_staging_files(spark, tmp_path, store):
    store.upsert(make_df(spark, NEW_ROWS, RESULTS))
    assert not list((tmp_path / "store [a]" / "_drafts").iterdir())


def test_partition_values_round_trip(spark, tmp_path):
    days = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    table = PartitionedTable(spark, str(tmp_path), RESULTS, ("view", "date", "count"))
    df = make_df(spark, [("overall", "Chile", day, 0.5, 7) for day in days], RESULTS)
    expected = {("overall", day, 7) for day in days}
    table.replace_partitions(df)
    assert table.partitions() == table.partitions_of(df) == expected
    assert table.partitions(date=None) == {("overall", None, 7)}
    assert_rows(table.read(expected), df)


@pytest.mark.parametrize(("n_rows", "is_split"), [(3000, False), (300_000, True)])
def test_skewed_partition_is_split_across_tasks_only_when_large(
    spark, tmp_path, n_rows, is_split
):
    day_expr = "date_add(DATE '2022-03-10', if(id % 3 = 0, 0, 1 + int(id % 40))) AS day"
    df = spark.range(n_rows, numPartitions=8).selectExpr(
        day_expr, "sha2(string(id), 512) AS text"
    )
    PartitionedTable(spark, str(tmp_path), df.schema, ("day",)).replace_partitions(df)
    n_files = len(list_data_files(tmp_path / f"day={DAY}"))
    assert n_files >= 4 if is_split else n_files == 1


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Fuzz with random strings of the characters that CSV readers treat specially.
    rng, alphabet = Random(0), "\"\\,\n\r \t#a'\x00\ufeff\u2028\x85😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5000)]
    rows = [(text, text[::-1], "russia", DAY) for text in texts] + [
        (None, "x", "russia", DAY)
    ]
    posts_df = make_df(
        spark, rows, "tweet string, country string, feed string, batch_date date"
    )
    table = open_batch_table(spark, str(tmp_path / "batches"), posts_df.schema)
    table.replace_partitions(posts_df)
    assert_rows(table.read(), rows)

    countries_df = posts_df.select("country")
    write_csv(countries_df, str(tmp_path / "manifest"))
    assert_rows(
        read_csv(spark, str(tmp_path / "manifest"), countries_df.schema), countries_df
    )


def test_country_batches_are_sorted_by_city_then_newest_first(spark, tmp_path):
    rng = Random(0)
    hits = [
        make_hit(
            seq,
            str(seq),
            city=rng.choice("AB"),
            post_date=rng.choice(["2022-03-10", "2022-03-11"]),
            post_time=f"{rng.randrange(24):02}:00:00",
        )
        for seq in range(2000)
    ]
    collection.write_country_batches(make_df(spark, hits, "city_posts"), str(tmp_path))
    parts = [
        path.read_text().splitlines() for path in sorted(list_data_files(tmp_path))
    ]
    written_seqs = [
        int(row["ingest_seq"]) for lines in parts for row in csv.DictReader(lines)
    ]
    hits.sort(
        key=lambda row: (row["post_date"], row["post_time"], row["ingest_seq"]),
        reverse=True,
    )
    assert len(parts) > 1
    assert written_seqs == [
        row["ingest_seq"] for row in sorted(hits, key=lambda row: row["city"])
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (collection.build_country_manifest, collection_sql.BUILD_COUNTRY_MANIFEST),
        (collection.collect_feeds, collection_sql.COLLECT_FEEDS),
        (collection.prepare_feeds, collection_sql.PREPARE_FEEDS),
        (landing.land_manifest_countries, landing_sql.LAND_MANIFEST_COUNTRIES),
    ],
    ids=["manifest", "collect", "prepare", "land"],
)
def test_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, output=str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, output=str(tmp_path)), awkward_dir, sql)


def test_link_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    hits_df = load_table(spark, awkward_dir, "city_posts")
    late_df = hits_df.filter("batch_date > '2022-03-13'")
    early_df = hits_df.filter("batch_date < '2022-03-20'")
    table = LinkTable(spark, str(tmp_path))
    for batch_df in (late_df, early_df.union(early_df), late_df):
        table.merge(batch_df)
    assert_matches_sql(table.read(), awkward_dir, collection_sql.MERGE_HITS_BY_LINK)


def test_link_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark, [make_hit(1, "old"), make_hit(2, "new", day=NEXT_DAY)], "city_posts"
        )
    )
    unaffected_files = list_data_files(tmp_path / "links" / f"first_batch_date={DAY}")
    table.merge(make_df(spark, [make_hit(3, "new", day=NEXT_DAY)], "city_posts"))
    assert_rows(
        table.read().select("link", "ingest_seq", "n_hits"),
        [("old", 1, 1), ("new", 3, 2)],
    )
    assert unaffected_files <= list_data_files(tmp_path)


def test_sql_tables_support_overwrite_and_append(spark):
    # These are dummy credentials for an embedded, in-process database.
    tables = databases.open_sql_tables(
        spark, databases.embedded_database_url(spark), "ann", "made-up"
    )
    views = ["overall", "russia"]
    assert "made-up" not in repr(tables)
    tables.write(make_df(spark, EXISTING_ROWS, RESULTS), views)
    tables.write(make_df(spark, NEW_ROWS, RESULTS), views, "append")
    assert_rows(tables.read(views), EXISTING_ROWS + NEW_ROWS)
    tables.write(make_df(spark, NEW_ROWS, RESULTS), views)
    assert_rows(tables.read(views), NEW_ROWS)


def test_sql_tables_preserve_dates_in_gregorian_cutover_gap(spark):
    tables = databases.open_sql_tables(spark, databases.embedded_database_url(spark))
    rows = [("overall", "Chile", date(1582, 10, 10), 0.5, 1)]
    tables.write(make_df(spark, rows, RESULTS), ["overall"])
    assert_rows(tables.read(["overall"]), rows)


def test_view_tables_work_with_any_connector(spark, tmp_path):
    tables = databases.ViewTables(
        spark, "orc", "path", {}, prefix=f"{tmp_path}/sentiments_"
    )
    tables.write(make_df(spark, EXISTING_ROWS, RESULTS), ["overall", "russia"])
    assert {path.name for path in tmp_path.iterdir()} == {
        "sentiments_overall",
        "sentiments_russia",
    }
    assert_rows(tables.read(["overall", "russia"]), EXISTING_ROWS)
