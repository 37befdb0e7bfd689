import hmac
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.identity import hmac_sha256
from tallyhouse.operators import network, privacy
from tallyhouse.plans import erasure
from tallyhouse.plans.loading import export_sources, read_export
from tallyhouse.plans.star_schema import StoredStarSchema
from tallyhouse.queries.privacy import masked_user_export
from tallyhouse.sources.files import Location
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import (
    read_sources,
    read_table,
    read_tables,
    store,
    table_path,
)
from tests.support import at, rows_of, table, write_data_folder

# All secrets, users and email addresses below are synthetic test data.
SECRET = "made-up secret"
ASKED, LAPSED, ACTIVE = 1, 2, 3
PII_TABLES = {
    "schools": [{"name": "Oak"}],
    "products": [],
    "app_users": [
        {
            "first_name": "Ask",
            "email": "ASKED@example.test",
            "device_id": "asked-phone",
            "created_at": "2024-06-01",
        },
        {
            "first_name": "Lapsed",
            "email": "lapsed@example.test",
            "device_id": "lapsed-pad",
            "created_at": "2020-01-01",
        },
        {
            "first_name": "Active",
            "email": "active@example.test",
            "created_at": "2020-01-01",
        },
    ],
    "referrals": [
        {
            "referrer_user_id": ACTIVE,
            "referred_user_id": ASKED,
            "referred_email": "asked.work@example.test",
        },
        {"referrer_user_id": ACTIVE, "referred_email": " Asked.Work@example.test"},
        {"referrer_user_id": ACTIVE, "referred_email": "never.joined@example.test"},
        {"referrer_user_id": ACTIVE, "referred_email": "friend@example.test"},
        {"referrer_user_id": ASKED, "referred_email": "other@example.test"},
    ],
    "purchases": [
        {"user_id": n, "purchased_at": f"2020-02-0{n}"} for n in (ASKED, LAPSED, ACTIVE)
    ],
    "app_events": [
        {"user_id": ASKED, "metadata_json": '{"note":"asked"}'},
        {
            "user_id": LAPSED,
            "event_type": "reward_awarded",
            "metadata_json": '{"to":"lapsed","reward_type":"x"}',
        },
    ],
    "landing_lines": [
        {"line_text": text, "landed_at": "2024-07-02"}
        for text in ("8,1,asked,,,", '"9","1","asked, cut', "10,3,,,,")
    ],
}


@pytest.mark.parametrize("secret", [SECRET, "long " * 30])
def test_token_matches_stdlib_hmac(spark, secret):
    token = (
        spark.range(1)
        .select(hmac_sha256(spark, F.lit("é@example.test"), secret))
        .first()[0]
    )
    assert (
        token
        == hmac.new(secret.encode(), "é@example.test".encode(), "sha256").hexdigest()
    )


def test_query_plan_text_does_not_depend_on_secret(spark, awkward_dir):
    def get_plan_text(secret: str) -> str:
        masked_df = privacy.mask_users(
            read_table(spark, awkward_dir, "app_users"), secret
        )
        masked_df.collect()
        return re.sub(
            r"(#|plan_id=|_common_expr_)\d+",
            "",
            masked_df._jdf.queryExecution().toString(),
        )

    assert get_plan_text(SECRET) == get_plan_text("another")


def test_tokens_match_only_for_equal_normalized_values(spark):
    values = ["é@example.test", " É@Example.Test ", "  ", "", None]
    users = table(
        spark, "app_users", *[{"email": value, "device_id": value} for value in values]
    )
    _, emails, devices = zip(
        *rows_of(
            privacy.mask_users(users, SECRET), "user_id", "email_token", "device_token"
        )
    )
    assert emails == (emails[0], emails[0], None, None, None)
    assert devices[3:] == (None, None)
    assert len({emails[0], *devices[:3]} - {None}) == 4
    assert (emails[0],) not in rows_of(
        privacy.mask_users(users, "another"), "email_token"
    )


def read_all_text(folder: Path) -> str:
    """Return the contents of all Parquet and CSV files under a folder as one lowercase string."""
    tables = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in folder.rglob("*.parquet")
        if path.is_file()
    ]
    return "".join(
        [
            *tables,
            *[path.read_text() for path in folder.rglob("*.csv") if path.is_file()],
        ]
    ).lower()


@pytest.fixture
def people_dir(tmp_path):
    return write_data_folder(tmp_path / "data", **PII_TABLES)


def test_masked_export_requires_secret_and_contains_no_pii(spark, people_dir, tmp_path):
    with pytest.raises(ValueError):
        masked_user_export(spark, people_dir)
    assert (
        masked_user_export(spark, people_dir, f"{tmp_path}/export", SECRET).count() == 3
    )
    assert not any(
        word in read_all_text(tmp_path / "export")
        for word in ("lapsed", "example", "phone", SECRET)
    )


@pytest.fixture
def subjects(spark, people_dir):
    users, referrals, *activity = read_tables(
        spark,
        people_dir,
        "app_users",
        "referrals",
        "purchases",
        "app_events",
        "landing_lines",
    )
    requests = [
        {"user_id": None, "email": email}
        for email in ("asked@example.test", "never.joined@example.test")
    ]
    inactive_users = privacy.find_inactive_users(
        users, referrals, *activity, inactive_since=at("2024-01-01")
    )
    return privacy.find_subjects(
        users, referrals, table(spark, "app_users", *requests), inactive_users
    )


def test_erasure_covers_all_storage_types_and_preserves_other_users(
    spark, people_dir, subjects, tmp_path
):
    root = tmp_path / "stores"
    for name in PII_TABLES:
        store(read_table(spark, people_dir, name), table_path(f"{root}/raw", name))
    StoredStarSchema(spark, f"{root}/raw", f"{root}/marts").build_marts()
    export_sources(
        spark,
        read_sources(spark, people_dir, ["app_users", "referrals"]),
        f"{root}/exports",
    )
    purchases = read_table(spark, people_dir, "purchases").withColumn(
        "d", F.to_date("purchased_at")
    )
    PartitionedTable(spark, f"{root}/daily", "d").append("start", purchases)
    (root / "loose.csv").write_text("user_id\n1\n")
    school_files_before = set((root / "raw/schools.parquet").iterdir())

    report = erasure.erase_personal_data(spark, [str(root)], subjects)

    assert report.filter("NOT residue <=> 0").isEmpty()
    assert (root / "loose.csv").read_text() == "user_id\n"
    remaining_text = read_all_text(root)
    assert not any(word in remaining_text for word in ("ask", "lapsed", "never.joined"))
    assert all(word in remaining_text for word in ("active@", "friend@"))
    star = StoredStarSchema(spark, f"{root}/raw", f"{root}/marts")
    assert rows_of(star["dim_user"], "user_id", "first_name") == [
        (LAPSED, None),
        (ACTIVE, "Active"),
    ]
    assert rows_of(star["fct_referral"], "referral_id", "referred_user_id") == [
        (n, None) for n in (1, 2, 3, 4)
    ]
    assert rows_of(star["raw.app_events"], "user_id", "metadata_json") == [
        (LAPSED, '{"reward_type":"x"}')
    ]
    assert rows_of(PartitionedTable(spark, f"{root}/daily").read(), "user_id") == [
        (LAPSED,),
        (ACTIVE,),
    ]
    assert (
        spark.read.parquet(f"{root}/daily/data")
        .filter(F.col("user_id") == ASKED)
        .isEmpty()
    )
    assert set((root / "raw/schools.parquet").iterdir()) == school_files_before
    assert not list(root.rglob("_redacted*"))


def test_erasure_removes_all_subject_identifiers_and_leaves_other_files_unchanged(
    spark, tmp_path
):
    user_id, email = 987654321, "gone@example.test"
    users = table(spark, "app_users", {"user_id": user_id, "email": email})
    edges = [
        {"referrer_user_id": a, "referred_user_id": b, "status": "converted"}
        for a, b in [(user_id, 2), (2, 3)]
    ]
    referrals = table(spark, "referrals", *edges)
    network.compute_referral_depth(referrals, f"{tmp_path}/depths")
    landing = tmp_path / "landing dir"
    landing.mkdir()
    # Some of these lines are intentionally malformed.
    (landing / "e1.csv").write_text(
        f'id,user\n1,{user_id},,,,{email}\n3,2,"cut\n\n2,{user_id},"cut\n 4,3,,,,\\\n'
    )
    (landing / "e2.csv").write_text("id,user\n5,3,,,,\n")
    stats_before = {path.name: path.stat() for path in landing.iterdir()}

    subjects = privacy.find_subjects(users, referrals, requests=users)
    report = erasure.erase_personal_data(
        spark, [str(tmp_path)], subjects, landing_dirs=[str(landing)]
    )

    assert str(user_id) not in read_all_text(tmp_path) and email not in read_all_text(
        tmp_path
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/depths")) == [
        (2, None, None, 1),
        (3, 2, None, 2),
    ]
    assert (landing / "e1.csv").read_text() == 'id,user\n3,2,"cut\n\n 4,3,,,,\\\n'
    assert (landing / "e1.csv").stat().st_mtime == pytest.approx(
        stats_before["e1.csv"].st_mtime, abs=0.01
    )
    assert (landing / "e2.csv").stat().st_ino == stats_before["e2.csv"].st_ino
    assert (str(landing), 8, 2, 0, 6, 1, 0) in rows_of(report)


def test_large_subject_lists_are_not_collected_to_driver(spark, tmp_path, bytes_moved):
    users = spark.range(100_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS user_id",
        "id = 0 AS erase",
        "concat(md5(string(id)), '@example.test') AS email_key",
    )
    subjects = privacy.DataSubjects(
        users.select("user_id", "erase"), users.select("email_key")
    )
    store(users.limit(2).select("user_id"), f"{tmp_path}/visits")
    invitations = users.limit(2).selectExpr(
        "1L AS referrer_user_id", "email_key AS referred_email"
    )
    store(invitations, f"{tmp_path}/invitations")

    byte_counts = bytes_moved(
        lambda: erasure.erase_personal_data(spark, [str(tmp_path)], subjects)
    )

    # The driver must receive fewer bytes than a single copy of the user IDs.
    assert byte_counts["returned"] < 100_000 * 8
    assert rows_of(spark.read.parquet(f"{tmp_path}/visits")) == rows_of(
        users.limit(2).filter("NOT erase"), "user_id"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/invitations")) == [(1, None)] * 2


def test_erasure_fails_on_unreadable_file_or_residual_email(spark, subjects, tmp_path):
    (tmp_path / "people.xlsx").write_text("")
    store(
        spark.range(1).select(F.lit("write to <Asked@example.test>").alias("note")),
        f"{tmp_path}/notes",
    )
    with pytest.raises(
        erasure.ErasureIncomplete, match="notes, .*people.xlsx"
    ) as exc_info:
        erasure.erase_personal_data(spark, [str(tmp_path)], subjects)
    assert rows_of(exc_info.value.report.filter("NOT residue <=> 0"), "residue") == [
        (None,),
        (1,),
    ]


def test_erasure_interrupted_between_files_preserves_other_users(
    spark, people_dir, subjects, tmp_path, monkeypatch
):
    path = f"{tmp_path}/stores/app_users.parquet"
    original_replace = Location.replace_content
    replaced = []
    read_table(spark, people_dir, "app_users").write.option(
        "maxRecordsPerFile", 1
    ).parquet(path)

    def fail_on_second_call(target_file: Location, staged_file: Location) -> None:
        if replaced:
            raise OSError("stopped by the test")
        replaced.append(original_replace(target_file, staged_file))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "replace_content", fail_on_second_call)
        erasure.erase_personal_data(spark, [f"{tmp_path}/stores"], subjects)
    assert rows_of(
        erasure.erase_personal_data(spark, [f"{tmp_path}/stores"], subjects),
        "files_rewritten",
    ) == [(1,)]
    assert rows_of(spark.read.parquet(path), "user_id", "email") == [
        (LAPSED, None),
        (ACTIVE, "active@example.test"),
    ]


def test_users_table_is_preserved_when_erasure_fails_on_another_table(
    spark, people_dir, subjects, tmp_path
):
    root = tmp_path / "stores"
    users = store(
        read_table(spark, people_dir, "app_users"), f"{root}/app_users.parquet"
    )
    store(read_table(spark, people_dir, "purchases"), f"{root}/purchases.parquet")
    # This file is intentionally corrupt.
    (root / "purchases.parquet/part-99999.parquet").write_text("not Parquet at all")
    with pytest.raises(Exception, match="part-99999"):
        erasure.erase_personal_data(
            spark, [str(root)], subjects, last=[f"{root}//app_users.parquet"]
        )
    assert users.count() == 3


def test_compressed_export_is_readable_after_erasure(
    spark, people_dir, subjects, tmp_path
):
    export_dir = f"{tmp_path}/exports"
    export_sources(
        spark, read_sources(spark, people_dir, ["app_users"]), export_dir, gzip=True
    )
    erasure.erase_personal_data(spark, [export_dir], subjects)
    users = read_export(spark, export_dir, "app_users")
    assert rows_of(users, "user_id", "email") == [
        (LAPSED, None),
        (ACTIVE, "active@example.test"),
    ]


def test_erasure_of_shared_folder_preserves_subject_list(
    spark, people_dir, subjects, tmp_path, monkeypatch
):
    shared_dir = f"{tmp_path}/shared"
    monkeypatch.setattr(
        "tallyhouse.sources.tables.shared_folder", lambda _spark: shared_dir
    )
    store(read_table(spark, people_dir, "app_users"))
    report = erasure.erase_personal_data(spark, [shared_dir], subjects)
    assert rows_of(report, "erased", "anonymized", "residue") == [(1, 1, 0)]
