"""Connected components of tables of links."""

from loglens.plans.components import connected_components


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_components_of_text(spark):
    links = spark.createDataFrame([("c", "b"), ("b", "ä"), ("x", "y")], "a string, b string")
    assert dict(connected_components(links).collect()) == {"b": "b", "c": "b", "ä": "b", "x": "x", "y": "x"}
