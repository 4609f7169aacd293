from pyspark.sql import functions as F

from fleetscope.functions import numeric, text
from fleetscope.operators.lookup import summary_year


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_text_blanks_missing_markers_but_keeps_case(spark):
    got = col_values(spark, ["  a  b\t c ", "nan", "None", "NAN", "", None, " "], text.clean_text)
    assert got == ["a b c", None, None, "NAN", None, None, None]


def test_whole_number_accepts_only_plain_whole_values(spark):
    raw = ["12", "12.0", " 12 ", "1,204", "12 aircraft", "n/a", "12d", "NaN", None, "12.5", "+7", ".0", "99999999999"]
    got = col_values(spark, raw, numeric.whole_number)
    assert got == [12, 12, 12, None, None, None, None, None, None, None, 7, 0, None]


def test_normalize_key_nfkc_dashes_and_spaces(spark):
    raw = [" Kenya ", "Ｎｉｇｅｒｉａ", "Guinea–Bissau", "Timor—Leste", "South  Africa", None, "Nigéria"]
    got = col_values(spark, raw, text.normalize_key)
    assert got == ["Kenya", "Nigeria", "Guinea-Bissau", "Timor-Leste", "South Africa", None, "Nigéria"]


def test_normalize_model_name_drops_parenthesised_groups(spark):
    raw = ["Glider (generic)", "Embraer 175 (short wing) LR", "  A  (x)(y) B ", None, "(only)"]
    assert col_values(spark, raw, text.normalize_model_name) == ["Glider", "Embraer 175 LR", "A B", "", ""]


def test_extract_year_first_whole_word_year(spark):
    raw = ["+1997-07-31T00:00:00Z", "the 1990s", "1899", "in 2101 or 2005", None, "x19991"]
    assert col_values(spark, raw, text.extract_year) == [1997, None, None, 2005, None, None]


def test_exact_percentages_and_scores(spark):
    df = spark.createDataFrame([(1, 28, 1), (4, 28, 4), (0, 57, 2), (1, 8, 1), (2, 3, 2)], "h15 long, n long, h10 long")
    out = df.select(
        numeric.exact_pct("h15", "n").alias("p15"), numeric.exact_pct("h10", "n").alias("p10"),
    ).collect()
    assert [(r.p15, r.p10) for r in out] == [(3.57, 3.57), (14.29, 14.29), (0.0, 3.51), (12.5, 12.5), (66.67, 66.67)]


def test_score_uses_rounded_shares(spark):
    from fleetscope.operators.reports import modernity_score_by_airline

    rows = [("a", "r", "c", 28, 2000.0, 1, 3.57, 1, 3.57), ("b", "r", "c", 28, 2000.0, 4, 14.29, 4, 14.29),
            ("c", "r", "c", 57, 2000.0, 0, 0.0, 2, 3.51), ("d", "r", "c", 9, 2000.0, 9, 100.0, 9, 100.0)]
    df = spark.createDataFrame(rows, "airline_name string, region string, country string, aircraft_count long, "
                                     "avg_entry_year double, modern_count_2015 long, pct_modern_2015 double, "
                                     "modern_count_2010 long, pct_modern_2010 double")
    got = {r.airline_name: r.modernity_score for r in modernity_score_by_airline(df).collect()}
    assert got == {"a": 5.36, "b": 21.44, "c": 1.76}


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 3), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(numeric.round_half_even_ratio(F.col("a") * 100, "b", 2)).collect()]
    assert got == [12.5, 37.5, 33.33, 0.0]
    df = spark.createDataFrame([(1, 800), (3, 800)], "a long, b long")
    assert [r[0] for r in df.select(numeric.round_half_even_ratio("a", "b", 4)).collect()] == [0.0012, 0.0038]


def test_summary_year_prefers_phrase_order_over_position(spark):
    texts = ["It first flew in 1987 and entered service in 1988.", "Made in 1975; its maiden flight was in 1980.",
             "No phrase here, built 1966 and 1970.", "Nothing at all."]
    assert col_values(spark, texts, summary_year) == [1988, 1980, 1966, None]


def test_filters_on_cleaned_text_tidy_it_once(spark):
    cleaned = spark.createDataFrame([(" a ",)], "v string").select(text.clean_text("v").alias("v")).where("v is not null")
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 2  # once in the filter and once in the result
    assert [r.v for r in cleaned.collect()] == ["a"]


def test_clean_text_tidies_every_kind_of_white_space(spark):
    raw = ["a b", "a b\n", "a\u00a0b", "\u2003a", "a\x0bb", "a\x85b", "Aérea  Sur", "Aérea Sur", "a\x1fb", "NaN ", "\u00a0"]
    want = ["a b", "a b", "a b", "a", "a b", "a b", "Aérea Sur", "Aérea Sur", "a\x1fb", None, None]
    assert col_values(spark, raw, text.clean_text) == want


def test_stripping_a_column_keeps_inner_spaces(spark):
    got = col_values(spark, ["a  b", " a  b\u00a0", "a b", "", None], lambda c: text.strip_column("v"))
    assert got == ["a  b", "a  b", "a b", "", None]


def test_tidy_text_is_kept_without_a_search_for_white_space(spark):
    rows = spark.createDataFrame([("a b",), (" a",), ("a\n",), ("",)], "v string")
    assert [r.t for r in rows.select(text.is_tidy("v").alias("t")).collect()] == [True, False, False, False]
