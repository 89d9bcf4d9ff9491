"""Countries taken from the nearest located post."""

from feedyard.operators.nearest import fill_countries

COLUMNS = "ind long, timestamp string, latitude double, longitude double, country string"


def filled(spark, scratch, places):
    rows = spark.createDataFrame([(ind, "then", *rest) for ind, *rest in places], COLUMNS)
    return {r.ind: r for r in fill_countries(spark, rows, f"{scratch}/search").collect()}


def test_neighbours_across_the_meridian_and_the_pole(spark, scratch):
    got = filled(spark, scratch, [
        (1, 10.0, 179.9, None), (2, 10.0, -179.9, "Fiji"), (3, 10.0, 178.0, "far"),
        (4, 89.9, 0.0, ""), (5, 89.9, 180.0, " North"), (6, 88.0, 0.0, "south of it"),
        (7, 90.0, 12.0, None), (8, -45.0, 370.0, None), (9, -45.0, 10.0, "Same place"),
    ])
    assert {i: (got[i].country, got[i].neighbour_ind) for i in (1, 4, 7, 8)} == {
        1: ("Fiji", 2), 4: (" North", 5), 7: (" North", 5), 8: ("Same place", 9)}
    assert (got[8].distance_m, got[4].distance_m, got[7].distance_m) == (0, 22239, 11119)


def test_ties_and_rows_that_stay(spark, scratch):
    got = filled(spark, scratch, [
        (1, 0.0, 10.0, None), (2, 0.0, 10.0, None), (5, 0.0, 11.0, "East"), (4, 0.0, 9.0, "West"), (3, 1.0, 10.0, "North"),
        (6, 0.0, 0.0, None), (7, 91.0, 10.0, ""), (8, None, 10.0, None), (9, float("nan"), 10.0, None), (10, 0.0, 0.0, "Nowhere"),
    ])
    assert [(got[i].country, got[i].neighbour_ind, got[i].is_filled) for i in (1, 2)] == [("North", 3, True)] * 2
    assert [(got[i].country, got[i].is_filled) for i in (6, 7, 8, 9, 10)] == [
        (None, False), ("", False), (None, False), (None, False), ("Nowhere", False)]
    assert len(got) == 10


def test_no_country_anywhere(spark, scratch):
    got = filled(spark, scratch, [(1, 5.0, 5.0, None), (2, 6.0, 6.0, "")])
    assert [(r.country, r.neighbour_ind, r.distance_m, r.is_filled) for r in got.values()] == [(None, None, None, True)] * 2


def test_crowded_places_next_to_empty_ones(spark, scratch):
    crowd = [(100 + i, 50.0 + (i % 40) * 1e-4, 8.0 + (i // 40) * 1e-4, f"c{i}") for i in range(1600)]
    seekers = [(1, 50.00111, 8.00208, None), (2, -50.0, -172.0, None), (3, 49.0, 8.0, None)]
    got = filled(spark, scratch, crowd + seekers)
    assert (got[1].neighbour_ind, got[3].neighbour_ind) == (100 + 11 + 21 * 40, 100)
    assert got[2].distance_m > 20_000_000
