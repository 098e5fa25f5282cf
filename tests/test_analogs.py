"""Hint parsing and the analog checks."""

from analogcast.operators import analogs


def test_parse_hints(spark):
    df = spark.createDataFrame([("n1", "category = Footwear;  price_tier~Mid"),
                                ("n2", " ; junk ; gender~Women ;season=FW=x"),
                                ("n3", None), ("n4", "nothing here")],
                               "new_product_id string, analog_constraint_hints string")
    got = sorted(tuple(r) for r in analogs.parse_hints(df).collect())
    assert got == [("n1", 1, "category", "=", "Footwear"), ("n1", 2, "price_tier", "~", "Mid"),
                   ("n2", 1, "gender", "~", "Women"), ("n2", 2, "season", "=", "FW=x")]


def test_category_checks_modes(spark):
    ratios = spark.createDataFrame([("q1", a) for a in "abc"] + [("q2", a) for a in "bc"],
                                   "query_product_id string, matched_product_id string")
    new = spark.createDataFrame([("q1", "Footwear", "Sneakers"), ("q2", "Footwear", "Sneakers")],
                                "new_product_id string, category string, subcategory string")
    cat = spark.createDataFrame([("a", "footwear ", "SNEAKERS"), ("b", "Footwear", None), ("c", "Apparel", "Tees")],
                                "product_id string, category string, subcategory string")
    got = {r["query_product_id"]: (r["n_analogs"], r["n_same"], r["passed_any"], r["passed_all"])
           for r in analogs.category_checks(ratios, new, cat).collect()}
    assert got == {"q1": (3, 1, True, False), "q2": (2, 0, False, False)}


def test_category_flags(spark):
    ratios = spark.createDataFrame([("q1", a) for a in "abc"] + [("q2", a) for a in "bc"],
                                   "query_product_id string, matched_product_id string")
    new = spark.createDataFrame([("q1", "Footwear", "Sneakers"), ("q2", "Footwear", "Sneakers")],
                                "new_product_id string, category string, subcategory string")
    cat = spark.createDataFrame([("a", "footwear ", "SNEAKERS"), ("b", "Footwear", None), ("c", "Apparel", "Tees")],
                                "product_id string, category string, subcategory string")
    got = {r["query_product_id"]: tuple(r)[1:] for r in analogs.category_flags(ratios, new, cat).collect()}
    assert got == {"q1": (True, True, True, True), "q2": (False, False, False, False)}
