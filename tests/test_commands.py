"""Smoke tests: run every command on synthetic feeds and check that no output is empty."""

import pytest

from tests.support import get_selected_cases, side_by_side
from tillstream.cli.commands import COMMANDS
from tillstream.cli.main import main
from tillstream.sources.feeds import SCHEMAS, read_feed
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import read_output

# Commands on the same line share a directory. In "option=value", the value is a feed name, a literal
# (a number or "earliest"), or else a path in that directory. A bare "option" means "option=option".
SCRIPTS = """
flatten-files source=landing output files-per-batch=9; infer-schema source=landing schema
serve-landing source=landing output files-per-batch=9; publish-payments source=payments output=avro
flatten-watched source=invoice_topic output log ends=invoice_topic
flatten-daily source=invoice_topic output; compact-items table=output rows-per-file=50
publish-invoices source=invoices output=in; rekey source=in output partitions=3 start=earliest
file-ledger source=landing output rejects; word-count source=landing output=counts
flatten-topic source=invoice_topic output; publish-avro source=invoice_topic output=avro
publish-csv source=invoices output; load-items source=invoices output=items
publish-invoices source=invoices output=in; notify-instantly source=in output start=earliest
publish-invoices source=invoices output=in; tail-invoices source=in output start=earliest
union-items json=invoice_topic avro=item_topic csv=item_csv_topic output
enrich-items source=invoices stores products output
notify source=invoice_topic output=sent; store-notifications source=sent output
notify-and-flatten source=invoice_topic output items
notify-and-flatten-shared source=invoice_topic output items
rewards source=item_topic output; milestones source=item_topic output=milestones
reward-chain source=invoice_topic items output
rewards-deduplicated source=invoice_topic output
upsert-balances source=reward_topic output rejects; read-balances source=output
open-period source=reward_topic output; merge-balances source=item_topic output
expire-balances source=item_topic output
decode-invoices source=invoice_topic output; repair-drift source=invoice_topic output=repaired
decode-avro source=item_topic output; decode-csv source=item_csv_topic output=csv
quarantine source=invoice_topic output rejects; route source=invoice_topic output=to-{route}
dedup source=invoices output; dedup-recent source=invoices output=recent horizon=5
upsert-invoices source=invoices output rejects; audit-clocks source=invoices output=clocks
corrected-sales source=invoices output; read-corrected-sales source=output
pair-payments invoices payments output hot=7; match-payments invoices payments output=matches
report-unmatched invoices payments output; decline-rates invoices payments output=rates
leaderboard source=invoices output; best-sellers source=invoices output=best
store-windows source=invoices output length=60 slide=30; card-sessions source=invoices output=trips
closed-hours source=invoices output=closed; daily-rollup source=invoices hours output
live-totals source=invoices output late rejects; merge-late source=late output
live-totals source=invoices output late rejects; read-live-totals source=output
category-sales files=invoice_files topic=invoice_topic stores products output
count-cards source=invoices output; basket-quantiles source=invoices output=quantiles
daily-reach source=invoices output; read-reach source=output days=3
card-reuse source=invoices output; watch-tills source=invoices output=silences
learn-amounts source=invoices output=usual; score-amounts source=invoices usual output alerts
daily-words source=text_lines output; read-trends source=output
frequent-words source=text_lines output
train-segments source=invoices model=m.json; assign-segments source=invoices model=m.json
train-propensity source=invoices model=m.json; score-propensity source=invoices model=m.json
recommend source=invoices report=hits.json; load-test source=invoice_topic rates=1000 seconds=1
""".strip().splitlines()


def test_scripts_cover_all_commands():
    assert {step.split()[0] for script in SCRIPTS for step in script.split(";")} == set(
        COMMANDS
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_feeds, tmp_path_factory):
    root = SharedPath(spark, tmp_path_factory.mktemp("commands"))
    inputs = {name: f"{awkward_feeds}/{name}.parquet" for name in SCHEMAS}
    inputs |= {"landing": str(root / "landing"), "earliest": "earliest"}
    lines_df = read_feed(spark, awkward_feeds, "invoice_files").select("line_text")
    lines_df.write.text(inputs["landing"])

    def run_and_count_output_rows(script: str) -> dict[str, int]:
        work_dir = root / str(SCRIPTS.index(script))
        for name, *options in map(str.split, script.split(";")):
            flags = []
            for option in options:
                flag, value = option.split("=") if "=" in option else (option, option)
                value = (
                    value if value.isdigit() else inputs.get(value, work_dir / value)
                )
                flags.append(f"--{flag}={value}")
            if COMMANDS[name].is_streaming:
                flags += [
                    f"--checkpoint={work_dir}-state",
                    "--trigger=once",
                    "--parallelism=1",
                ]
            assert main([name, *flags]) == 0
        outputs = [name for name in work_dir.names() if not name.endswith(".json")]
        return {name: read_output(work_dir / name).count() for name in outputs}

    with side_by_side(
        run_and_count_output_rows, get_selected_cases(request)
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", SCRIPTS, ids=lambda script: script.split(";")[-1].split()[0]
)
def test_commands_write_non_empty_outputs(outcomes, case):
    assert 0 not in outcomes[case].result().values()
