from scorebook.plans import catalog
from scorebook.plans.catalog import dataset_catalog, dataset_catalog_job
from scorebook.plans.datasets import Datasets
from scorebook.sources.tables import CHECK_RULES, DATASET_TAGS, read_table
from tests.helpers import incidents


def test_every_column_is_described_and_counted(spark, sf0001):
    found = {(r.dataset, r.column_name): r for r in dataset_catalog_job(spark, sf0001).collect()}
    data = Datasets(spark, sf0001)
    rules = [(r.relation, r.column_name) for r in read_table(spark, sf0001, CHECK_RULES).collect()]
    expected = set()
    for tag in read_table(spark, sf0001, DATASET_TAGS).collect():
        frame = data[tag.dataset]
        rows = frame.collect()
        for place, (column, kind) in enumerate(frame.dtypes, 1):
            row, values = found[tag.dataset, column], [r[place - 1] for r in rows]
            expected.add((tag.dataset, column))
            assert (row.layer, row.position, row.data_type) == (tag.layer, place, kind)
            assert row.description.strip() and row.rules == rules.count((tag.dataset, column))
            assert row.nulls == values.count(None)
            assert row.distinct_values == len(set(values) - {None}), (tag.dataset, column)
    assert found.keys() == expected


def test_columns_of_raw_tables_are_counted_once(spark, sf0001, monkeypatch):
    counted, facts = [], catalog.column_facts

    def noted_facts(tables):
        counted.extend(tables)
        return facts(tables)

    monkeypatch.setattr(catalog, "column_facts", noted_facts)
    dataset_catalog_job(spark, sf0001)
    assert len(counted) == 9 and not {"incident_reports", "match_results", "player_match_stats"} & set(counted)


def test_missing_and_repeated_values_of_raw_and_staged_columns(spark):
    raw = incidents(spark, [{"incident_id": "I1", "region": None}, {"incident_id": "I1", "region": None},
                            {"incident_id": None, "region": "", "impact_score": -0.0},
                            {"incident_id": "i1", "region": "EU", "impact_score": 0.0}])
    other = incidents(spark, [{"incident_id": "I9"}])
    tags = spark.createDataFrame([("incident_reports", "raw"), ("stage_incidents", "staging")], "dataset STRING, layer STRING")
    rules = spark.createDataFrame([], "relation STRING, column_name STRING")

    def facts(**overrides):
        rows = dataset_catalog(Datasets(spark, overrides=overrides), tags, rules).collect()
        return {(r.dataset, r.column_name): (r.nulls, r.distinct_values) for r in rows}

    found = facts(incident_reports=raw)
    for dataset in ("incident_reports", "stage_incidents"):
        assert [found[dataset, c] for c in ("incident_id", "region", "impact_score")] == [(1, 2), (2, 2), (0, 2)]
    assert found["stage_incidents", "loaded_at"] == (0, 1)
    assert set(facts(incident_reports=raw.limit(0)).values()) == {(0, 0)}
    # A relation that is not built from the raw table is counted by itself.
    apart = facts(incident_reports=raw, stage_incidents=other)
    assert apart["incident_reports", "incident_id"] == (1, 2) and apart["stage_incidents", "incident_id"] == (0, 1)
