"""Tests for the CLI: console output, written tables and exit codes."""

import json

import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import CATALOG
from ledgerloom.cli import main
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TRANSACTIONS,
    TEXT_BLOCKS,
)
from tests.comparing import rows
from tests.exports import (
    make_arrow_table,
    as_text,
    block,
    contract,
    make_source_df,
    transaction,
)


@pytest.fixture
def run(spark, source, tmp_path):
    """Return a CLI runner for a source whose only invalid record is a transaction dated 2026-01-02."""
    invalid_transaction = transaction(2, date="2026-01-02", nonce=-1)
    source.land(RAW_BLOCKS.spec, make_source_df(spark, RAW_BLOCKS, block(1), block(5)))
    source.land(
        RAW_TRANSACTIONS.spec,
        make_source_df(spark, RAW_TRANSACTIONS, transaction(1), invalid_transaction),
    )
    source.land(RAW_CONTRACTS.spec, make_source_df(spark, RAW_CONTRACTS, contract()))
    return lambda command: main(
        f"{command} --source ~/source".replace("~", str(tmp_path)).split()
    )


@pytest.fixture
def printed(capsys):
    return lambda field: [
        json.loads(line)[field] for line in capsys.readouterr().out.splitlines()
    ]


def test_backfill_exits_nonzero_when_table_is_rejected(run, printed):
    assert run("backfill --last 2026-01-01 --option path=~/one") == 0
    assert printed("rows_loaded") == [2, 1, 1]
    assert run("backfill --format orc --option path=~/two --dedup normalised") == 1
    assert printed("failed_rule") == [None, "nonce", None]


def test_catchup_reports_only_partitions_processed_in_current_run(run, printed):
    command = "catchup --tables transactions --option path=~/out --journal ~/journal"
    assert run(command) == 1
    assert printed("partition_date") == ["2026-01-01", "2026-01-02"]
    assert run(command) == 0
    assert printed("partition_date") == []


@pytest.mark.parametrize(
    ("line", "table", "hashes"),
    [
        ("quarantine --option path=~/out", "TRANSACTIONS_QUARANTINE", [("0xt2",)]),
        ("reload --first 2026-01-02 --option path=~/out", "TRANSACTIONS", [("0xt2",)]),
        (
            "topup --waive nonce --option path=~/out --journal ~/j",
            "TRANSACTIONS",
            [("0xt1",), ("0xt2",)],
        ),
        ("mend --tables blocks --option path=~/out", "BLOCKS", [("0xb1",), ("0xb5",)]),
        ("stream transactions --home ~/out", "TRANSACTIONS", [("0xt1",)]),
        (
            "backfill --waive nonce --option path=~/out",
            "TRANSACTIONS",
            [("0xt1",), ("0xt2",)],
        ),
        (
            "build fees --first 2026-01-02 --option path=~/out",
            "TRANSACTION_FEES",
            [("0xt2",)],
        ),
        ("merge new-transactions --home ~/out", "TRANSACTIONS", [("0xt1",), ("0xt2",)]),
        (
            "merge current-transactions --since 2026-02-01 --home ~/h --output ~/out/now",
            "now",
            [],
        ),
        (
            "merge chain --since 2026-01-01 --home ~/h --output ~/out/now",
            "now",
            [("0xb1",), ("0xb5",)],
        ),
        ("run blocks_etl --output ~/out/result", "result", [("0xb1",), ("0xb5",)]),
    ],
)
def test_commands_write_expected_tables(spark, run, tmp_path, line, table, hashes):
    assert run(line) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out/{table}"), "hash") == hashes


def test_audit_fails_until_all_partitions_are_loaded(run, printed):
    common_args = "--tables transactions --option path=~/out"
    run(f"reload --last 2026-01-01 {common_args}")
    assert run(f"audit {common_args}") == 1
    assert printed("status") == ["current", "not_loaded"]
    run(f"reload --first 2026-01-02 {common_args}")
    assert run(f"audit {common_args}") == 0


def test_waiving_rule_releases_quarantined_rows(spark, run, tmp_path):
    run("quarantine --tables transactions --option path=~/out")
    assert (
        main(["release", "--waive", "nonce", "--option", f"path={tmp_path}/out"]) == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/TRANSACTIONS"), "hash") == [
        ("0xt1",),
        ("0xt2",),
    ]


def test_text_export_is_rejected_in_strict_mode_but_can_fill_gaps(spark, run, tmp_path):
    text_rows = [as_text(block(1), hash="other"), as_text(block(3), size="N/A")]
    pq.write_table(
        make_arrow_table(TEXT_BLOCKS, text_rows),
        tmp_path / "source/text_blocks.parquet",
    )
    assert run("text blocks --strict --option path=~/out") == 1
    assert (
        run("backfill --tables blocks --option path=~/out")
        == run("repair --option path=~/out")
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/BLOCKS"), "hash") == [
        ("0xb1",),
        ("0xb3",),
        ("0xb5",),
    ]


def test_catchup_repair_and_release_share_one_warehouse(spark, run, tmp_path):
    pq.write_table(
        make_arrow_table(TEXT_BLOCKS, [as_text(block(3))]),
        tmp_path / "source/text_blocks.parquet",
    )
    assert run("catchup --option path=~/out --journal ~/journal") == 1
    assert (
        run("repair --option path=~/out")
        == run("quarantine --first 2026-01-02 --option path=~/out")
        == 0
    )
    assert (
        main(["release", "--waive", "nonce", "--option", f"path={tmp_path}/out"]) == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/BLOCKS"), "number") == [
        (1,),
        (3,),
        (5,),
    ]
    assert run("audit --tables transactions --option path=~/out") == 0


def test_score_uses_model_saved_by_train(spark, run, tmp_path):
    assert run("train gas --before 2026-02-01 --home ~/model") == 0
    assert run("score gas --home ~/model --output ~/quotes") == 0
    assert (
        rows(spark.read.parquet(f"{tmp_path}/quotes"), "predicted_gas")
        == [(21_000.0,)] * 2
    )


def test_missing_source_error_names_table(spark, tmp_path, capsys):
    assert (
        main(
            ["backfill", "--source", str(tmp_path), "--option", f"path={tmp_path}/out"]
        )
        == 2
    )
    assert "blocks: no source data" in capsys.readouterr().err


def test_reversed_date_range_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            "reload --first 2026-02-01 --last 2026-01-01 --source any --option path=any".split()
        )
    assert "--first is after --last" in capsys.readouterr().err


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == CATALOG.keys()
