"""Credit requests: parse JSON payloads, validate them, score, decide and explain.

Everything is column expressions over the ``payload`` text (Spark's VARIANT
functions), so parsing runs inside generated code with no Python UDF. Payloads
that Spark's strict parser refuses only because of the bare tokens NaN,
Infinity or -Infinity are re-parsed with those tokens (outside string literals)
replaced by an empty object, which then fails the numeric type check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import FEATURES, clamp01, decision, heuristic_risk, round_decimal_exact

# JSON string literals, lone quotes, or runs of text outside strings.
_JSON_TOKENS = r'"(?:[^"\\]|\\.)*"|"|[^"]+'
_NON_FINITE = r"-?\b(?:NaN|Infinity)\b"
# A string field may carry a decimal number (optionally with exponent and surrounding blanks).
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Typed request fields: (Spark type, must be whole).
NUMERIC_FIELDS: dict[str, tuple[str, bool]] = {
    "income": ("double", False),
    "age": ("int", True),
    "avg_spend_90d": ("double", False),
    "total_late_payments": ("bigint", True),
    "current_bureau_score": ("double", False),
}

# Range rules: (reason, predicate that marks a violation).
RULES: list[tuple[str, str, object]] = [
    ("income_not_positive", "income", lambda c: c <= 0),
    ("age_under_18", "age", lambda c: c < 18),
    ("spend_negative", "avg_spend_90d", lambda c: c < 0),
    ("late_negative", "total_late_payments", lambda c: c < 0),
    ("score_out_of_range", "current_bureau_score", lambda c: (c < 0) | (c > 1)),
]



@dataclass(frozen=True)
class Contract:
    """Numeric fields of a request besides its client, their range rules, and which of them may be null or absent."""

    numbers: dict[str, tuple[str, bool]]
    rules: list[tuple[str, str, object]]
    optional: frozenset[str] = frozenset()


REQUEST = Contract(NUMERIC_FIELDS, RULES)

# Fields that requests carry besides once the bureau, previous-application and point-of-sale features enter the model.
COUNTS = ["bureau_credits", "active_credits", "months_seen", "known_months", "previous_applications", "pos_loans", "overdue_months"]
OPTIONAL_NUMBERS = ["debt_ratio", "overdue_share", "worst_status", "approval_rate", "mean_amount", "latest_decision_day", "mean_instalments_left"]
ENRICHED_REQUEST = Contract(
    NUMERIC_FIELDS | {f: ("bigint", True) for f in COUNTS} | {f: ("double", False) for f in ["total_debt", *OPTIONAL_NUMBERS]},
    RULES + [(f"negative_{f}", f, lambda c: c < 0) for f in COUNTS],
    frozenset(OPTIONAL_NUMBERS),
)

# The interim explanation the scoring service returns until model explanations ship.
FIXED_EXPLANATION = [("current_bureau_score", -0.18), ("total_late_payments", 0.12), ("income", -0.05)]
DECISION_THRESHOLD = 0.3


def payload_variant(payload: Column) -> Column:
    """The payload as VARIANT, NULL when it is not one JSON value (bare NaN / Infinity tolerated).

    The parser stops after the first value, so the payload is parsed as the first of two elements:
    only if the second is its own digest did nothing else follow.
    """
    tokens = F.regexp_extract_all(payload, F.lit(_JSON_TOKENS), 0)
    neutral = F.transform(
        tokens,
        lambda t: F.when(F.startswith(t, F.lit('"')), t).otherwise(F.regexp_replace(t, _NON_FINITE, "{}")),
    )
    return F.coalesce(_only_value(payload, F.md5(payload)), _only_value(F.array_join(neutral, ""), F.md5(payload)))


def _only_value(text: Column, digest: Column) -> Column:
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.try_variant_get(pair, "$[0]", "variant"))


def _is_whole(x: Column) -> Column:
    return x == F.floor(x)


def parse_requests(df: DataFrame, payload: str = "payload", contract: Contract = REQUEST) -> DataFrame:
    """Add ``parsed``, the client and the typed fields of the contract; fields that do not convert are NULL.

    The work is staged in separate projections (payload -> object -> field nodes
    -> typed values) so each payload is parsed once per row rather than once per
    field reference.
    """
    fields = ["client_id", *contract.numbers]
    # Of a repeated key the last value counts, as in most JSON readers.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = payload_variant(F.col(payload))
    staged = df.withColumn("_obj", F.when(F.regexp_like(F.col(payload), F.lit(r"^\s*\{")), v))
    staged = staged.withColumns({f"_node_{f}": F.try_variant_get("_obj", f"$.{f}", "variant") for f in fields})
    kinds = {}
    for f in fields:
        node = F.col(f"_node_{f}")
        kinds[f"_kind_{f}"] = F.schema_of_variant(node)
        kinds[f"_present_{f}"] = F.coalesce(node.isNotNull() & ~F.is_variant_null(node), F.lit(False))
        kinds[f"_text_{f}"] = F.try_variant_get(node, "$", "string")
    staged = staged.withColumns(kinds)
    doubles = {}
    for f in contract.numbers:
        kind, text = F.col(f"_kind_{f}"), F.col(f"_text_{f}")
        doubles[f"_double_{f}"] = (
            F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(F.col(f"_node_{f}"), "$", "double"))
            .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
        )
    staged = staged.withColumns(doubles)
    values = {
        "parsed": F.col("_obj").isNotNull(),
        "client_id": F.when(
            F.col("_present_client_id") & (F.col("_kind_client_id") == "STRING"), F.col("_text_client_id")
        ),
    }
    for f, (spark_type, whole) in contract.numbers.items():
        d = F.col(f"_double_{f}")
        ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
        if whole:
            ok = ok & _is_whole(d)
        values[f] = F.when(F.col(f"_present_{f}") & ok, d.try_cast(spark_type) if whole else d)
    out = staged.withColumns(values)
    helpers = [c for c in out.columns if c.startswith(("_obj", "_node_", "_kind_", "_text_", "_double_"))]
    return out.drop(*helpers)


def validation_errors(contract: Contract = REQUEST) -> Column:
    """Sorted reasons a parsed request breaks the schema or the range rules (empty when valid)."""
    reasons = []
    for name in ["client_id", *contract.numbers]:
        present = F.col(f"_present_{name}")
        if name not in contract.optional:
            reasons.append(F.when(~present, F.lit(f"missing_{name}")))
        reasons.append(F.when(present & F.col(name).isNull(), F.lit(f"bad_type_{name}")))
    for reason, field, bad in contract.rules:
        reasons.append(F.when(bad(F.col(field)), F.lit(reason)))
    checked = F.array_sort(F.array_compact(F.array(*reasons)))
    return F.when(F.col("parsed"), checked).otherwise(F.array(F.lit("malformed_json")))


def validate_requests(parsed: DataFrame, contract: Contract = REQUEST) -> DataFrame:
    """Add ``errors`` (sorted reasons) and ``valid`` to parsed requests; drop helper columns."""
    out = parsed.withColumn("errors", validation_errors(contract)).withColumn("valid", F.size("errors") == 0)
    return out.drop(*[c for c in out.columns if c.startswith("_present_")])


def with_interim_probability(
    df: DataFrame,
    out: str = "probability_of_default",
    score: Column | str = "current_bureau_score",
    late: Column | str = "total_late_payments",
) -> DataFrame:
    """Add the interim scorer's probability: heuristic risk clamped to [0, 1], rounded to 4
    decimals from its exact binary value (half to even only on exact ties)."""
    return round_decimal_exact(df, clamp01(heuristic_risk(score, late)), out, 4)


def fixed_explanation() -> Column:
    """The interim explanation as array<struct<feature string, impact double>>."""
    return F.array(
        *[F.struct(F.lit(f).alias("feature"), F.lit(float(i)).alias("impact")) for f, i in FIXED_EXPLANATION]
    )


def score_valid(valid: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Add probability_of_default, decision and explanation to validated requests."""
    scored = with_interim_probability(valid)
    return scored.withColumn("decision", decision("probability_of_default", threshold)).withColumn(
        "explanation", fixed_explanation()
    )


def additive_shapley(requests: DataFrame, background: DataFrame) -> DataFrame:
    """Exact Shapley values of the unrounded interim scorer against a background sample.

    The scorer ((1 - score) + min(late, 10) * 0.05) * 0.5 is a sum of one term per
    feature, so each coalition's mean over the background splits per feature and
    the Shapley value of feature j is term_j(x) - mean_b term_j(b); features the
    scorer ignores get 0. The background enters only through two means, computed
    once as scalar subqueries, so no request is paired with background rows.
    """

    def score_term(s: Column) -> Column:
        return (F.lit(1.0) - s) * F.lit(0.5)

    def late_term(late: Column) -> Column:
        return F.least(late, F.lit(10)).cast("double") * F.lit(0.05) * F.lit(0.5)

    mean_score = background.agg(F.avg(score_term(F.col("current_bureau_score")))).scalar()
    mean_late = background.agg(F.avg(late_term(F.col("total_late_payments")))).scalar()
    impacts = {
        "income": F.lit(0.0),
        "age": F.lit(0.0),
        "avg_spend_90d": F.lit(0.0),
        "total_late_payments": late_term(F.col("total_late_payments")) - mean_late,
        "current_bureau_score": score_term(F.col("current_bureau_score")) - mean_score,
    }
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), impacts[f].alias("impact")) for f in FEATURES])
    return requests.select("request_id", F.inline(rows))


def top_impacts(impacts: DataFrame, n: int = 3, key: str = "request_id") -> DataFrame:
    """The n contributions of largest absolute size per key, ties by feature name, ranked 1..n."""
    w = Window.partitionBy(key).orderBy(F.abs("impact").desc(), F.col("feature").asc())
    return (
        impacts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(key, F.col("rank").cast("int").alias("rank"), "feature", "impact")
    )
