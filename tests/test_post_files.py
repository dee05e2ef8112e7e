"""Tests for restoring, reading, validating and landing collector files. All files are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from itertools import product
from random import Random

import pytest

from moodatlas import DEFAULT_STUDY
from moodatlas.operators.profiles import landed_totals
from moodatlas.plans import landing
from moodatlas.session import temporary_settings
from moodatlas.sources.file_tree import FileTree, lay_out
from moodatlas.sources.post_files import (
    select_batch_files,
    checked_records,
    get_valid_records,
)
from moodatlas.sources.tables import load_table
from tests.awkward_tables import random_csv_text, format_csv_line
from tests.builders import DAY, NEXT_DAY, list_data_files, make_df, write_files
from tests.comparison import assert_rows

SMALL_BLOCKS = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


def make_posts_csv(*records: str) -> str:
    return "id,tweet\n" + "".join(f"{record}\n" for record in records)


def parse_valid_records_in_python(path: str, text: str) -> list[tuple]:
    """Return (path, id, tweet, near) for each valid record, parsed with Python's csv module."""
    # The csv module also ends a record at a carriage return, so substitute a placeholder first.
    rows = csv.reader(io.StringIO(text.replace("\r", "\ue000"), newline=""))
    header, *records = [
        [field.replace("\ue000", "\r") for field in row] for row in rows if row
    ]
    well_formed_rows = [
        dict(zip(header, record)) for record in records if len(record) == len(header)
    ]
    sparse_rows = [
        {name: value for name, value in record.items() if value}
        for record in well_formed_rows
    ]
    return [
        (
            path,
            int(row["id"]) if "id" in row else None,
            row.get("tweet"),
            row.get("near"),
        )
        for row in sparse_rows
        if row.get("id", "0").isdigit()
    ]


@pytest.fixture(scope="module")
def random_files():
    rng = Random(0)
    files = {
        f"{index}.csv": random_csv_text(rng, rng.choice([5, 200])) for index in range(8)
    }
    multi_block_record = format_csv_line(["1", 'say "a",\n\nb\n' * 1000])
    return files | {"long.csv": f"\n\nid,tweet\n{multi_block_record}2,end"}


@pytest.mark.parametrize(
    "max_whole_file_bytes", [10**6, 5000], ids=["whole", "in blocks"]
)
def test_records_match_python_csv_module(
    spark, tmp_path, random_files, max_whole_file_bytes
):
    tree = FileTree(spark, write_files(tmp_path, random_files))
    with temporary_settings(spark, SMALL_BLOCKS):
        valid_records = get_valid_records(checked_records(tree, max_whole_file_bytes))
        actual = valid_records.select("file_path", "id", "tweet", "near").collect()
    assert_rows(
        actual,
        [
            row
            for file in random_files.items()
            for row in parse_valid_records_in_python(*file)
        ],
    )


@pytest.mark.parametrize("max_whole_file_bytes", [10**6, 0], ids=["whole", "in blocks"])
def test_byte_order_marks_and_unclosed_quotes(spark, tmp_path, max_whole_file_bytes):
    files = {
        "a.csv": "\ufeff" + make_posts_csv("1,a"),
        "b.csv": make_posts_csv("2,b", '"3,c', "4,d"),
    }
    records = checked_records(
        FileTree(spark, write_files(tmp_path, files)), max_whole_file_bytes
    )
    expected = [("header", None)] * 2 + [
        ("good", 1),
        ("good", 2),
        ("wrong_width", None),
    ]
    assert_rows(records.select("status", "id"), expected)


@pytest.mark.parametrize("max_whole_file_bytes", [10**6, 0], ids=["whole", "in blocks"])
def test_crlf_and_lf_files_parse_identically(spark, tmp_path, max_whole_file_bytes):
    lines = ["", "id,tweet,near", "1,a,Chile", "", '2,"b\r\nc","Peru"', "3,d,", "4", ""]
    files = {"lf.csv": "\n".join(lines), "crlf.csv": "\r\n".join(lines)}
    records = checked_records(
        FileTree(spark, write_files(tmp_path, files)), max_whole_file_bytes
    )
    expected = [("good", "a", "Chile"), ("good", "b\r\nc", "Peru"), ("good", "d", None)]
    expected += [("header", "tweet", "near"), ("wrong_width", None, None)]
    assert_rows(records.select("status", "tweet", "near"), expected * 2)


def test_only_matching_batch_files_are_indexed(spark, tmp_path):
    keys = product(("russia", "ukraine"), ("Côte [Sud]", "Peru"), (DAY, NEXT_DAY))
    names = [
        f"a/cities/{feed}_{country}_X_{day}_tweets.csv" for feed, country, day in keys
    ]
    root = write_files(tmp_path, dict.fromkeys(names, make_posts_csv("1,a")))
    filters = {"feed": "russia", "country": "Côte [Sud]", "batch_date": DAY}
    files = select_batch_files(
        spark, root, DEFAULT_STUDY, "*/cities", **filters
    ).whole_files()
    assert len(files.inputFiles()) == 1 and files.first().file_path == names[0]


def test_large_files_are_selected_and_keyed_like_small_files(spark, tmp_path):
    names = [f"russia_A+B é_{DAY}", f"russia_A_City_{DAY}", "russia_A_2022-02-30"]
    root = write_files(
        tmp_path, {f"{name}_tweets.csv": make_posts_csv("1,a") for name in names}
    )
    tree = select_batch_files(spark, root, DEFAULT_STUDY, kind="country")
    valid_records = get_valid_records(checked_records(tree, max_whole_file_bytes=0))
    assert_rows(
        valid_records.select("feed", "country", "batch_date", "id"),
        [("russia", "A+B é", DAY, 1)],
    )


def test_restored_files_preserve_paths_and_stay_inside_root(spark, tmp_path):
    paths = [
        "a b/c+d,%20[é].csv",
        "_site/.x.csv",
        "k=v/10:30 %3A%25.csv",
        "../outside.csv",
    ]
    rows = [{"file_path": path, "file_text": make_posts_csv("1,é\r")} for path in paths]
    root = tmp_path / "root [1] 100%"
    lay_out(make_df(spark, rows, "raw_files"), str(root))
    assert (root / paths[0]).read_bytes() == make_posts_csv("1,é\r").encode()
    assert list(tmp_path.iterdir()) == [root]
    tree = FileTree(spark, str(root))
    assert_rows(tree.paths(), [(path,) for path in paths])
    assert_rows(
        get_valid_records(checked_records(tree)).select("file_path"), tree.paths()
    )


def test_read_day_folder_lists_only_target_date(spark, tmp_path):
    expected_paths = [f"{site}/raw_tweets/{DAY}/russia/any.csv" for site in "ab"]
    excluded_paths = [
        f"a/raw_tweets/{NEXT_DAY}/russia/x.csv",
        f"a/raw_tweets/{DAY}/ukraine/x.csv",
    ]
    root = write_files(
        tmp_path, dict.fromkeys(expected_paths + excluded_paths, make_posts_csv("1,a"))
    )
    records = landing.read_day_folder(spark, "", files=root, run_date=NEXT_DAY)
    assert sorted(row.file_path for row in records.collect()) == expected_paths
    assert len(records.inputFiles()) == 2
    assert landing.read_day_folder(
        spark, "", files=root, run_date=date(2030, 1, 1)
    ).isEmpty()


def test_missing_root_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        landing.read_post_files(spark, "", files=str(tmp_path / "nowhere"))


def test_bad_records_are_quarantined_until_fixed(spark, tmp_path):
    def validate_and_read_quarantine(*records: str):
        root = write_files(tmp_path / "in", {"a.csv": make_posts_csv(*records)})
        landing.validate_post_files(spark, "", files=root, output=str(tmp_path))
        return spark.read.parquet(str(tmp_path / "bad_records"))

    bad_id = ("a.csv", "x,b", "bad_id")
    wrong_width = ("a.csv", '3,"c\n",d', "wrong_width")
    assert_rows(
        validate_and_read_quarantine("1,a", "x,b", '3,"c\n",d'), [bad_id, wrong_width]
    )
    assert_rows(validate_and_read_quarantine("1,a", "x,b", "3,c"), [bad_id])


def test_landing_rerun_overwrites_only_input_countries_and_dates(spark, tmp_path):
    def land_files(site: str, files: dict[str, str], **options):
        root = write_files(tmp_path / site, files)
        totals = landing.land_raw_files(
            spark, "", files=root, output=str(tmp_path), **options
        )
        return totals.select("country", "batch_date", "n_ukraine", "n_russia").collect()

    initial_files = {
        f"ukraine_Niger_{DAY}_tweets.csv": make_posts_csv("1,a", "bad"),
        f"russia_Nigeria_{DAY}_tweets.csv": make_posts_csv("2,b", "bad"),
        f"russia_Niger_{NEXT_DAY}_tweets.csv": make_posts_csv("3,c"),
    }
    land_files("first", initial_files)
    next_day_partition = tmp_path / "country_posts.parquet" / f"batch_date={NEXT_DAY}"
    next_day_files = list_data_files(next_day_partition)
    rerun_files = {
        f"a/raw_tweets/{DAY}/russia/russia_Niger_{DAY}_tweets.csv": make_posts_csv(
            "4,d", "4,d"
        ),
        f"a/raw_tweets/{DAY}/russia/russia_Niger_{NEXT_DAY}_tweets.csv": make_posts_csv(
            "5,e", "6,f"
        ),
    }
    expected = [("Niger", DAY, 0, 2), ("Nigeria", DAY, 0, 1), ("Niger", NEXT_DAY, 0, 1)]
    assert_rows(land_files("second", rerun_files, run_date=NEXT_DAY), expected[:2])
    all_totals = landed_totals(load_table(spark, str(tmp_path), "country_posts"))
    assert_rows(all_totals.drop("n_ids", "tweet_chars"), expected)
    assert list_data_files(next_day_partition) == next_day_files
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(quarantine.select("file_path"), [(f"russia_Nigeria_{DAY}_tweets.csv",)])


def test_merging_one_country_preserves_inputs_and_other_countries(spark, tmp_path):
    files = {
        f"russia_Niger_Agadez_{DAY}_tweets.csv": "tweet,id\na,1\n",
        f"russia_Niger_Zinder_{DAY}_tweets.csv": make_posts_csv("2,b"),
        f"russia_Nigeria_Lagos_{DAY}_tweets.csv": make_posts_csv("3,c"),
        f"ukraine_Niger_Agadez_{DAY}_tweets.csv": make_posts_csv("4,d"),
    }
    root = write_files(tmp_path, files)

    def merge_and_collect_ids(**filters):
        merged = landing.combine_city_files(
            spark, "", files=root, output=root, **filters
        )
        return sorted(row.id for row in merged.collect())

    assert merge_and_collect_ids(feed="russia", country="Niger") == [1, 2]
    assert merge_and_collect_ids(country="Nigeria") == [1, 2, 3]
    assert merge_and_collect_ids() == [1, 2, 3, 4]
    assert all((tmp_path / name).exists() for name in files)
    landed = landing.land_country_batches(
        spark, "", batches=f"{root}/batches", run_date=NEXT_DAY
    )
    assert_rows(landed, [("Niger", DAY, 1, 2, 3, 3), ("Nigeria", DAY, 0, 1, 1, 1)])
