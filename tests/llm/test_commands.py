"""Test that every corpus command runs from CLI options and that commands can be chained. All texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from itemrank.llm import licenses
from itemrank.llm.cli import COMMANDS, main
from itemrank.llm.outputs import resolve_committed_path
from tests.llm.corpus import prose
from tests.stopping import InjectedFailure, inject_failure

TEXTS = [
    *(prose(seed, 120) for seed in range(20)),
    prose(0, 120),
    "Released under the MIT License.",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command line and reads its output rows. ``@name`` expands to a temp path."""
    common_fields = {"lang": "en", "domain": "news", "conv_id": 1, "role": "user"}
    rows = [
        {
            "doc_id": i,
            "turn": i,
            "text": text,
            "quality": int(i < 21),
            "source": "ab"[i % 2],
            **common_fields,
        }
        for i, text in enumerate(TEXTS)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "rows")
    pq.write_table(pa.table({"item_id": [1], "text": [TEXTS[5]]}), tmp_path / "items")

    def run_command(command: str) -> list[dict]:
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        output_path = str(tmp_path / args[0])
        assert main([*args, "--output", output_path]) == 0
        return pq.read_table(resolve_committed_path(spark, output_path)).to_pylist()

    return run_command


def test_every_command_writes_expected_row_count(run):
    expected = {
        "find-similar --docs @rows": 22,
        "drop-near-duplicates --docs @rows --percent 90": 21,
        "filter-quality --docs @rows": 21,
        "score-quality --docs @rows --labels @rows": 22,
        "dedup-lines --docs @rows": 22,
        "dedup-new-lines --docs @rows --index @index --batch monday": 22,
        "decontaminate --docs @rows --items @items --error-percent 10": 21,
        "scan-licenses --docs @rows": 22,
        "identify-languages --docs @rows --labelled @rows": 22,
        'mix --docs @rows --labelled @rows --sources {"a":1} --most-copies 2': 22,
        "shard --docs @rows --shards 3": 22,
        "format-chats --messages @rows": 1,
    }
    assert {command.split()[0] for command in expected} == COMMANDS.keys()

    with ThreadPoolExecutor(6) as pool:
        assert dict(zip(expected, map(len, pool.map(run, expected)))) == expected


def test_command_reruns_only_when_input_or_options_change(run):
    run("decontaminate --docs @rows --items @items")
    rows = run("scan-licenses --docs @decontaminate")
    assert len(rows) == 21 and {
        row["doc_id"]: row["license"] for row in rows if row["license"]
    } == {21: "MIT"}

    with inject_failure(licenses, "scan_licenses"):
        with pytest.raises(InjectedFailure):
            run("scan-licenses --docs @decontaminate --coverage 0.9")
        assert run("scan-licenses --docs @decontaminate") == rows
        run("decontaminate --docs @rows --items @items --error-percent 0")
        with pytest.raises(InjectedFailure):
            run("scan-licenses --docs @decontaminate")


def test_missing_input_returns_error_code(spark, tmp_path):
    assert (
        main(
            [
                "scan-licenses",
                "--docs",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "found"),
            ]
        )
        == 1
    )
