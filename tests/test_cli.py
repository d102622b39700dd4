"""The refresh command line."""

from scorebook.cli import main
from scorebook.sources.storage import ReportStore


def test_refresh_command_writes_reports_and_prints_a_line_per_dataset(spark, sf0001, tmp_path, capsys):
    reports = str(tmp_path / "reports")
    assert main(["refresh", "--inputs", sf0001, "--reports", reports,
                 "--tags", "premier_league", "--exclude", "staging"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    datasets = {line.split("\t")[0] for line in lines[:-1]}
    assert datasets == {"match_results", "player_match_stats", "weekly_team_performance",
                        "weekly_top_scorers", "weekly_player_form"}
    store = ReportStore(spark, reports)
    assert store.exists("weekly_player_form") and not store.exists("critical_incidents")


def test_load_command_replaces_the_raw_table_that_a_refresh_reads(spark, sf0001, tmp_path, capsys):
    from scorebook.sources.schemas import MATCH_SCHEMA

    # Invented match lines.
    csv, tables = tmp_path / "matches.csv", str(tmp_path / "raw")
    line = "G{},2024-03-02,2023-24,1,Ash,Birch,2,0,Park,100,NULL\n"
    for count in (3, 2):
        csv.write_text(MATCH_SCHEMA.header + "\n" + "".join(line.format(i) for i in range(count)))
        assert main(["load", "--csv", str(csv), "--table", "match_results", "--tables", tables]) == 0
        assert capsys.readouterr().out.strip() == f"match_results\t{count}"
    assert main(["refresh", "--inputs", sf0001, "--raw-tables", tables, "--reports", str(tmp_path / "reports"),
                 "--names", "weekly_team_performance"]) == 0
    assert "match_results\traw\t2\t0" in capsys.readouterr().out
