"""End-to-end CLI tests, from CSV ingestion to warehouse SQL queries. All test data is synthetic."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from cardmart.cli import EXIT_CHECKS_FAILED, main
from cardmart.jobs import JOBS
from cardmart.sources.partner_files import EXPECTED_HEADER
from tests import samples

EXPORT = {
    "customers": """\
CustomerID,FullName,Gender,City,Country,Email,DateOfBirth
C1,ada quill,f,{city},Vardia,ada@example.test,1990-05-17""",
    "cards": """\
CardID,CustomerID,CardType,CardStatus,CreditLimit,ExpiryDate
K1,C1,Classic,Active,"60,000",2030-01-31""",
    "merchants": """\
MerchantID,MerchantName,MerchantCategory,City,Country,RiskLevel,LoadDate
M1,Corner Shop,Travel,Northport,Vardia,High,last night""",
    "transactions": f"{EXPECTED_HEADER}\nT-{{city}},C1,K1,M2,12000,VDR,Purchase,POS,0.2,2024-01-15,gateway.csv",
}


@pytest.fixture
def cardmart(spark):
    """Return a CLI runner that uses a unique schema prefix per call to simulate a new process."""
    return lambda *args: main(
        ["--schema-prefix", f"cli_{uuid4().hex}_", *map(str, args)]
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    for load_date, city in {"2024-01-31": "northport", "2024-02-29": "southby"}.items():
        export_dir = tmp_path_factory.mktemp("export")
        for name, template in EXPORT.items():
            (export_dir / f"{name}.csv").write_text(template.format(city=city))
        main(
            [
                "--schema-prefix",
                "loaded_",
                "load",
                str(export_dir),
                str(root),
                "--format",
                "csv",
                "--date",
                load_date,
            ]
        )
    return root


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_documents_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


def test_report_reads_loaded_warehouse(cardmart, loaded, tmp_path):
    assert (
        cardmart("run", "customer_history_sample", loaded, "--output", tmp_path / "out")
        == 0
    )
    sample = pq.read_table(tmp_path / "out", columns=["city", "record_status"])
    assert sample.to_pydict() == {
        "city": ["Northport", "Southby"],
        "record_status": ["Expired", "Active"],
    }


def test_sql_supports_pascal_case_source_column_names(loaded, tmp_path):
    query = """
        SELECT c.City, f.TransactionID
        FROM old_gold.Fact_Transactions f JOIN old_gold.Dim_Customer c USING (CustomerKey)
        WHERE f.IsFraud AND c.IsCurrent
    """
    main(
        [
            "--schema-prefix",
            "old_",
            "sql",
            str(loaded),
            query,
            "--pascal-case",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"City": "Southby", "TransactionID": "T-southby"}
    ]


def test_audit_fails_on_unmatched_keys_only_in_strict_mode(cardmart, loaded, capsys):
    assert cardmart("audit", loaded) == 0
    assert cardmart("audit", loaded, "--strict", "--thorough") == EXIT_CHECKS_FAILED
    assert "2 unmatched keys" in capsys.readouterr().out


def test_compaction_lists_obsolete_directories(cardmart, loaded, capsys):
    assert cardmart("compact", loaded) == 0
    obsolete_dirs = {
        line.partition(f"{loaded}/")[2] for line in capsys.readouterr().out.splitlines()
    }
    assert {
        "gold/fact_transactions/1/part=settled",
        "landing/_cards.editions/1",
    } <= obsolete_dirs
    assert not any(directory.startswith("landing/cards") for directory in obsolete_dirs)
    assert (
        cardmart("run", "top_customers", loaded) == 0
        and "24000.00" in capsys.readouterr().out
    )


def test_land_writes_listed_tables_to_landing_zone(cardmart, source_of, tmp_path):
    (tmp_path / "list.csv").write_text(
        "source_id,source_table,target_table,is_enabled\n1,raw_cards,cards,true"
    )
    source_dir = source_of(raw_cards=[samples.card()])
    assert (
        cardmart("land", source_dir, tmp_path / "list.csv", tmp_path / "landing") == 0
    )
    assert any(
        "K1,C1,Classic" in file.read_text()
        for file in (tmp_path / "landing").rglob("*.csv")
    )


def test_table_list_drives_load_and_must_include_required_tables(
    cardmart, source_of, tmp_path, capsys
):
    def load(cards_enabled):
        entries = [
            "1,raw_customers,Customers,true",
            f"2,raw_cards,cards,{cards_enabled}",
            "3,raw_cards,spare,true",
        ]
        entries += [
            "4,raw_merchants,merchants,true",
            "5,raw_transactions,transactions,true",
            "6,absent,absent,true",
        ]
        (tmp_path / "list.csv").write_text(
            "\n".join(["source_id,source_table,target_table,is_enabled", *entries])
        )
        return cardmart(
            "load",
            source_dir,
            root,
            "--list",
            tmp_path / "list.csv",
            "--date",
            samples.JANUARY,
        )

    cards = [samples.card(), samples.card("K2", samples.FEBRUARY)]
    source_dir = source_of(raw_cards=cards, raw_transactions=[samples.transaction()])
    root = tmp_path / "warehouse"
    with pytest.raises(SystemExit, match="1"):
        load(cards_enabled=False)
    assert (
        "loaded raw_cards as cards" in capsys.readouterr().err
        and not (root / "silver").exists()
    )

    assert load(cards_enabled=True) == 0 and not (root / "landing" / "cards").exists()
    query = """
        SELECT s.card_id, l.rows_written
        FROM listed_gold.fact_transactions JOIN listed_gold.dim_card USING (card_key)
        JOIN listed_bronze.spare s USING (card_id) JOIN listed_audit.load_log l ON l.table_name = 'bronze_cards'
    """
    main(
        [
            "--schema-prefix",
            "listed_",
            "sql",
            str(root),
            query,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"card_id": "K1", "rows_written": 1}
    ]
    assert (
        cardmart("compact", root) == 0
        and "landing/_3-spare.editions/1" in capsys.readouterr().out
    )


def test_partner_files_and_follow_commands_populate_target_tables(
    cardmart, tmp_path, capsys
):
    for directory in ("partners", "inbox"):
        (tmp_path / directory).mkdir()
    (tmp_path / "partners" / "a.csv").write_text(
        EXPORT["transactions"].format(city="partner")
    )
    samples.write_table(
        tmp_path / "inbox" / "a.parquet",
        "raw_transactions",
        [samples.transaction(amount="20000")],
    )
    root = tmp_path / "warehouse"
    assert cardmart("partner-files", tmp_path / "partners", root) == 0
    assert cardmart("follow", "alerts", tmp_path / "inbox", root) == 0

    for table in ("new_silver.partner_transactions", "new_live.fraud_alerts"):
        main(["--schema-prefix", "new_", "sql", str(root), f"SELECT * FROM {table}"])
    stdout = capsys.readouterr().out
    assert "T-partner" in stdout and "NORMAL" in stdout


def test_user_errors_exit_with_message_instead_of_traceback(cardmart, tmp_path, capsys):
    report_args = ["run", "fraud_summary", tmp_path]
    for args in (
        ["audit", tmp_path],
        report_args,
        [*report_args, "--export-dir", tmp_path],
    ):
        with pytest.raises(SystemExit, match="1"):
            cardmart(*args)
    stderr = capsys.readouterr().err
    assert all(
        message in stderr
        for message in (
            "there is no warehouse",
            "does not exist",
            "takes no --export-dir",
        )
    )
