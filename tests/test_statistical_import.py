"""The statistical import and its definition nodes on small made-up tables with hand-written answers."""

import pytest

from freshet.operators import statistics as st
from freshet.sources import nodes as node_io

RULES = [("Smok", "healthBehavior", "dcs:{value}"), ("Urb", "residence", "[{value}]")]


@pytest.fixture(scope="module")
def imported(spark):
    tables = {
        "by_place": ["unit,deg,sex,age,geo\\TIME_PERIOD\t2019 \t2020 ", "PC,D1,F,TOTAL,DE\t10.5 \t11 ",
                     "PC,D1,F,TOTAL,EU27_2020\t1 \t2 ", "PC,D1,F,TOTAL,EU28\t3 \t4 ", "PC,D1,F,Y18,DE\t5 \t6 ",
                     "PC,D9,F,TOTAL,XX\t: \t12 "],
        "by_time": ["unit,deg,sex,age,time\\geo\tDE\tEU28", "PC,D1,M,TOTAL,2018\t7 \t8 "],
    }
    lines = spark.createDataFrame([(t, i, line) for t, rows in tables.items() for i, line in enumerate(rows)],
                                  "table_name string, line_no int, line string")
    places = spark.createDataFrame([("country/DEU", "country", "DE")], "place_id string, kind string, country_code string")
    # Labels for places and times lie in wait; none may be used.
    codes = spark.createDataFrame([("deg", "D1", "Urban"), ("geo", "DE", "geo:de"), ("geo", "EU28", "geo:eu28"),
                                   ("geo", "EU27_2020", "geo:eu27_2020"), ("time", "2018", "time:2018")],
                                  "dim_name string, code string, label string")
    templates = spark.createDataFrame([(t, "Share_{deg}_{sex}") for t in tables], "table_name string, template string")
    observations, _ = st.statistical_import(lines, places, codes, templates)
    return {(r.variable, r.time, r.geo): r.observation for r in observations.collect()}


def test_import_publishes_countries_only(imported):
    assert {k: float(v) for k, v in imported.items() if v is not None} == {
        ("Share_Urban_F", "2019", "country/DEU"): 10.5, ("Share_Urban_F", "2020", "country/DEU"): 11.0,
        ("Share_D9_F", "2020", "XX"): 12.0, ("Share_Urban_M", "2018", "country/DEU"): 7.0}
    assert not [k for k in imported if "eu2" in k[2].lower()]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "needle string, property string, value_template string")


@pytest.fixture(scope="module")
def nodes(spark, rules):
    ids = ["Percent_Smoker_In_Count_Person_UrbanArea", "Count_Person_UrbanArea_Smoker", None]
    return st.variable_nodes(spark.createDataFrame([(i,) for i in [*ids, ids[0]]], "variable string"), rules)


def properties(nodes):
    return {r.node_id: {p.key: p.value for p in r.props} for r in nodes.collect()}


def test_variable_nodes(nodes):
    found = properties(nodes)
    assert set(found) == {"Percent_Smoker_In_Count_Person_UrbanArea", "Count_Person_UrbanArea_Smoker"}
    share, count = found["Percent_Smoker_In_Count_Person_UrbanArea"], found["Count_Person_UrbanArea_Smoker"]
    assert share["measurementDenominator"] == "dcs:Count_Person_UrbanArea" and "measurementDenominator" not in count
    assert share["healthBehavior"] == count["healthBehavior"] == "dcs:Smoker"
    assert share["residence"] == count["residence"] == "[UrbanArea]"
    assert share["name"].startswith('"Percentage Smoker Among ') and share["name"].endswith(' Population"')


def test_rewritten_and_suppressed_properties(spark, rules):
    ids = spark.createDataFrame([("Percent_SmokerOrDrinker_In_Count_Person",), ("Count_Person_Smoker_Urban",)],
                                "variable string")
    found = properties(st.variable_nodes(ids, rules, [("Or(?=[A-Z])", "__")], [("residence", "healthBehavior")]))
    assert found["Percent_SmokerOrDrinker_In_Count_Person"]["healthBehavior"] == "dcs:Smoker__Drinker"
    urban = found["Count_Person_Smoker_Urban"]
    assert urban["residence"] == "[Urban]" and "healthBehavior" not in urban


def test_denominators_without_a_node(spark, nodes, rules):
    missing = st.missing_denominators(nodes, nodes.select("node_id"))
    assert [r.node_id for r in missing.collect()] == ["Count_Person_UrbanArea"]
    made = properties(st.denominator_nodes(missing, rules))["Count_Person_UrbanArea"]
    assert made["residence"] == "[UrbanArea]" and made["name"] == '"Population: Urban Area"'
    known = spark.createDataFrame([("Count_Person_UrbanArea",)], "node_id string")
    assert st.missing_denominators(nodes, known).count() == 0


def test_nodes_survive_writing_and_reading(spark, nodes, tmp_path):
    node_io.write_nodes(nodes, str(tmp_path / "nodes"))
    back = {(r.id, r.key, r.value) for r in node_io.read_nodes(spark, str(tmp_path / "nodes")).collect()}
    assert back == {(i, k, v) for i, props in properties(nodes).items() for k, v in props.items()}
