"""Nearest competitors against a comparison of all pairs, on made-up businesses."""

import math
import random

from revmine.plans.nearby import EARTH_KM, nearest_competitors

SCHEMA = "business_id string, latitude double, longitude double, categories string"


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(1.0, h)))


def compare(spark, made, k=5):
    places, kinds = {}, {}
    for name, lat, lon, categories in made:
        kinds.setdefault(name, set()).update(c.strip() for c in (categories or "").split(",") if c.strip())
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            places.setdefault(name, set()).add((lat, lon))
    want = set()
    for a in places:
        near = sorted((min(distance(p, q) for p in places[a] for q in places[b]), b) for b in places if a != b and kinds[a] & kinds[b])
        want |= {(a, i + 1, b, round(d, 6)) for i, (d, b) in enumerate(near[:k])}
    found = nearest_competitors(spark.createDataFrame(made, SCHEMA), k).collect()
    assert {(r.business_id, r.rank, r.competitor_id, round(r.distance_km, 6)) for r in found} == want
    assert len(found) == len(want)


def test_poles_date_line_and_lonely_places(spark):
    made = [("north", 90.0, 10.0, "Food"), ("north2", 89.9, -170.0, "Food"), ("south", -90.0, 0.0, "Food"), ("west", 0.0, -179.99, "Food"),
            ("east", 0.0, 179.99, "Food, Bars"), ("edge", 0.0, 180.0, "Bars"), ("zero", 0.0, 0.0, "Bars"), ("alone", 1.0, 1.0, "Spa"),
            ("nowhere", None, 1.0, "Food"), ("wrong", 91.0, 1.0, "Food"), ("nan", float("nan"), 1.0, "Food"), ("none", 1.0, 1.0, None)]
    compare(spark, made)
    assert nearest_competitors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cities_several_positions_and_equal_distances(spark):
    draw, made = random.Random(3), []
    for i in range(260):
        lat, lon = draw.choice([(36.1, -115.1), (36.1, -115.1), (-41.3, 179.9), (68.0, 20.0)])
        spread = draw.choice([0.0, 0.001, 0.01, 1.5])
        row = (f"b{i}", round(lat + draw.uniform(-1, 1) * spread, 5), round(lon + draw.uniform(-0.1, 0.1) * spread, 5),
               ", ".join(draw.sample(["Food", "Bars", "Spa", "Zoo"], draw.choice([1, 1, 2]))))
        made += [row] * draw.choice([1, 1, 2])
        if i % 9 == 0:
            made.append((f"b{i}", draw.uniform(-80, 80), draw.uniform(-180, 180), "Food"))
    compare(spark, made)
