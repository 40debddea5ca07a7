"""Tests for batch job outputs and rerun behavior."""

import json
from pathlib import Path

import pytest

from tests import brute_force
from tests.expected import ExpectedResults
from tests.support import frame, collect_sorted_rows, read_text_lines
from twinsift import HashFamily, Settings, Store
from twinsift.cli import main
from twinsift.operators.signatures import (
    iter_stored_hash_families,
    compute_min_hashes_from_coefficients,
)
from twinsift.plans.resumable import STAGES, ResumableRun
from twinsift.plans.saved_runs import run_saved_settings
from twinsift.plans.screening import validate_lines
from twinsift.sources.tables import SCHEMAS

LINES = ["d1 a b c d", "d2 a b c d", "d3 a b c d e", "d4 w x y z"]
CORPUS_LINES_SCHEMA = SCHEMAS["corpus_lines"]
TEXTS_SCHEMA = "key bigint, text string"


@pytest.fixture
def corpus(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/lines.txt").write_text("\n".join(LINES))
    return f"{tmp_path}/in"


def test_report_command_writes_report_parameters_and_coefficients(
    spark, corpus, tmp_path, capsys
):
    main(
        [
            "report",
            corpus,
            " ",
            "0.5",
            "2",
            "20",
            "3",
            "true",
            "false",
            "TRUE",
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    shingle_sets = brute_force.shingle_lines([(line, " ") for line in LINES], 2)
    expected = brute_force.format_report_lines(
        brute_force.build_comparison_rows(shingle_sets, 0.5, 20, 3, estimated=False)
    )
    assert read_text_lines(capsys.readouterr().out.strip()) == expected

    store = Store(spark, tmp_path / "out")
    parameters = json.loads(
        Path(store.path("parameters"), "parameters.json").read_text()
    )
    assert parameters == vars(Settings(0.5, 2, 20, 3, True)) | {
        "input": corpus,
        "write_coefficients": True,
    }
    assert list(iter_stored_hash_families(store.read("coefficients"))) == [
        (list(range(20)), HashFamily.seeded(20))
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("0.8 3 100 4 true true", "required: write_coefficients"),
        ("0.8 0 100 4 true true true", "shingle_size must be at least 1"),
        ("0.8 3 100 4 yes true true", "expected true or false"),
    ],
)
def test_report_command_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["report", "in", " ", *arguments.split(), "--output", "out"])
    assert complaint in capsys.readouterr().err


def test_report_command_accepts_regex_separator(spark, corpus, tmp_path, capsys):
    Path(corpus, "tabs.txt").write_text("d5\tw x\t y\tz")
    cli_args = [
        "1",
        "3",
        "20",
        "2",
        "false",
        "false",
        "false",
        "--regex",
        "true",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["report", corpus, r"[ \t]+", *cli_args], spark)
    assert [
        line[:5] for line in read_text_lines(capsys.readouterr().out.strip())[2:-1]
    ] == ["d1,d2", "d4,d5"]
    assert (
        Store(spark, tmp_path / "out").properties.items()
        >= {"separator": r"[ \t]+", "regex": True}.items()
    )
    with pytest.raises(ValueError, match="not a valid regular expression"):
        main(["report", corpus, "[ ", *cli_args], spark)


def test_multi_block_hash_family_matches_brute_force_signature(spark):
    coefficients = [
        (3 * i, a, b) for i, (a, b) in enumerate(brute_force.coefficients(7))
    ]
    sets_df = frame(
        spark,
        "id string, shingles array<int>",
        [("a", [1, -5, 2**31 - 1]), ("none", None)],
    )
    result_df = compute_min_hashes_from_coefficients(
        sets_df,
        frame(spark, SCHEMAS["hash_coefficients"], coefficients[::-1]),
        block_size=3,
    )
    signature = brute_force.signature(frozenset({1, -5, 2**31 - 1}), 7)
    assert collect_sorted_rows(result_df) == [
        ("a", 3 * i, value) for i, value in enumerate(signature)
    ]


def test_query_command_writes_result_and_excluded_records(spark, odd_dir, tmp_path):
    main(["query", "lsh_matches", odd_dir, "--output", str(tmp_path)], spark)
    assert (
        collect_sorted_rows(Store(spark, tmp_path).read("result"))
        == ExpectedResults(odd_dir).lsh_matches()
    )
    assert Store(spark, tmp_path / "work").read("set_aside").count() == 6


def test_validation_keeps_one_line_per_id_and_quarantines_the_rest(spark, tmp_path):
    invalid_lines = {
        "no_separator": "d5",
        "no_id": "  ",
        "too_short": "d1 a",
        "id_taken": "d1 x y z",
    }
    rows = [
        ("b", LINES[0]),
        ("a", LINES[0]),
        *(("a", line) for line in invalid_lines.values()),
    ]
    validate_lines(frame(spark, CORPUS_LINES_SCHEMA, rows), str(tmp_path), Settings())
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store.read("accepted")) == [("a", "d1", LINES[0])]
    assert collect_sorted_rows(store.read("quarantine")) == sorted(
        ("a", line, status, 1) for status, line in invalid_lines.items()
    )


def test_each_saved_run_writes_report_or_rejection_reason(spark, tmp_path):
    runs = [(1, "a", 2), (2, "a", 2), (3, "nowhere", 2), (4, "a", 0), (5, None, 2)]
    settings_rows = [
        (run_id, corpus, " ", 1.0, 3, 50, band_size, False, False)
        for run_id, corpus, band_size in runs
    ]
    lines_df = frame(spark, CORPUS_LINES_SCHEMA, [("a", line) for line in LINES])
    run_saved_settings(
        frame(spark, SCHEMAS["run_settings"], settings_rows), lines_df, str(tmp_path)
    )

    store = Store(spark, tmp_path)
    expected_pairs = [("d1", "d2", None, None, 1.0)]
    reports = {
        path.name: read_text_lines(str(path))
        for path in Path(store.path("reports")).glob("run_id=*")
    }
    assert reports == {
        f"run_id={n}": brute_force.format_report_lines(rows)
        for n, rows in ((1, expected_pairs), (2, expected_pairs), (3, []))
    }
    assert collect_sorted_rows(store.read("rejected")) == [
        (4, "band_size must be at least 1, not 0"),
        (5, "corpus is missing"),
    ]


def test_number_of_saved_runs_is_not_limited(spark, tmp_path):
    settings_df = frame(
        spark,
        SCHEMAS["run_settings"],
        [(n, "a", " ", 1.0, 3, 50, 2, False, False) for n in range(1001)],
    )
    pairs_df = run_saved_settings(
        settings_df,
        frame(spark, CORPUS_LINES_SCHEMA, [("a", line) for line in LINES]),
        str(tmp_path),
    )
    assert collect_sorted_rows(pairs_df) == [
        (n, "d1", "d2", None, None, 1.0) for n in range(1001)
    ]
    assert (
        len(list(Path(Store(spark, tmp_path).path("reports")).glob("run_id=*"))) == 1001
    )


def test_resumable_run_recomputes_only_incomplete_or_stale_stages(
    spark, corpus, tmp_path
):
    def create_run(**settings):
        return ResumableRun(spark, corpus, f"{tmp_path}/stages", Settings(**settings))

    assert create_run().run(stop_after="signatures") == ["shingles", "signatures"]
    with pytest.raises(RuntimeError), Store(
        spark, tmp_path / "stages/candidates"
    ).replace() as failed_transaction:
        failed_transaction.write("rows", spark.range(1))
        raise RuntimeError
    assert create_run().run() == ["candidates", "matches"]
    assert create_run().run() == []
    assert collect_sorted_rows(create_run().read()) == [("d1", "d2", 25, 1.0)]

    with pytest.raises(FileNotFoundError):
        create_run(band_size=5).read()
    assert create_run(band_size=5).run() == ["candidates", "matches"]
    assert collect_sorted_rows(create_run(band_size=5).read()) == [
        ("d1", "d2", 20, 1.0)
    ]

    Path(corpus, "more.txt").write_text("d5 w x y z")
    assert not any(map(create_run(band_size=5).is_finished, STAGES))
