"""Statistical imports: wide coded tables to long observations and variable definitions.

Input is the raw text of wide tab-separated tables, one row per line
``(table_name, line_no, line)``; line 0 is the header.  The header's first
field packs the dimension names (``unit,bmi,isced11,sex,age,geo\\TIME_PERIOD``),
the remaining fields are periods (or places when the last dimension is
``time``).  Each data line's first field packs its dimension codes, then one
value per period: a number, optionally followed by a flag letter, or a
missing-value marker.

Headers are one row per table.  They are joined to the data lines through
:func:`freshet.functions.joins.join_lookup`, which broadcasts them after
checking their size, so a table holding a third of all lines is not sent to
a single task.  Series-level steps partition by (table, dimensions, place),
whose groups are bounded by the number of periods in a header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.joins import join_lookup

# Dimension names renamed on reading: packed key names and legacy names.
DIMENSION_RENAMES = {"geo\\TIME_PERIOD": "geo", "time\\geo": "time", "isced97": "isced11",
                     "quantile": "quant_inc"}
# Aggregate areas that are not single countries.
AGGREGATE_AREAS = ["EU27_2020", "EU28"]
# Exact value texts that mean "not available".
MISSING_MARKERS = [": ", ": u", ": @C"]
# Characters removed from a value before it is read as a number (markers and flags).
FLAG_CHARACTERS = ":udc "
DEFINITION_FLAG = ("d", "_DefinitionDiffers")
RELIABILITY_FLAG = ("u", "_LowReliability")


def _rename(name):
    expr = F.when(F.lit(False), name)
    for old, new in DIMENSION_RENAMES.items():
        expr = expr.when(name == old, F.lit(new))
    return expr.otherwise(name)


def headers(lines: DataFrame) -> DataFrame:
    """One row per table: dimension names (renamed), header fields and the last dimension."""
    head = lines.where(F.col("line_no") == 0).groupBy("table_name").agg(F.first("line").alias("line"))
    fields = F.split("line", "\t")
    names = F.transform(F.split(F.element_at(fields, 1), ","), lambda n: _rename(F.trim(n)))
    rest = F.transform(F.slice(fields, 2, 1 << 20), lambda f: F.trim(f))
    return head.select("table_name", names.alias("names"), rest.alias("fields"),
                       F.element_at(names, -1).alias("last_dim"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their dimension names and header fields attached."""
    data = lines.where(F.col("line_no") > 0).select(
        "table_name", "line_no", F.split("line", "\t").alias("cells"))
    data = data.withColumn("codes", F.split(F.element_at("cells", 1), ","))
    return join_lookup(data, headers(lines), ["table_name"])


def dim_value(name: str):
    """The line's code for dimension ``name`` (NULL when the table lacks it)."""
    i = F.array_position("names", F.lit(name))
    return F.when(i > 0, F.try_element_at("codes", i.cast("int")))


def split_dimensions(lines: DataFrame) -> DataFrame:
    """One row per data line and dimension: its name and (untrimmed) code."""
    d = data_lines(lines)
    return d.select("table_name", "line_no", "codes", F.posexplode("names").alias("dim_pos", "dim_name")).select(
        "table_name", "line_no", F.col("dim_pos").cast("int"), "dim_name",
        F.try_element_at("codes", (F.col("dim_pos") + 1).cast("int")).alias("dim_value"))


def observations(lines: DataFrame, keep_dims: bool = False, **per_line: Column) -> DataFrame:
    """Wide lines to long observations: one row per data line and header field.

    The header fields are periods when the last dimension is ``geo`` and
    places when it is ``time``.  ``dims`` joins the line's other codes with
    commas; ``value`` is the field text as read.  ``per_line`` are further columns,
    worked out once for each line from its ``names`` and ``codes``.
    """
    d = data_lines(lines).withColumns(per_line)
    n = F.size("names")
    last_code = F.try_element_at("codes", n)
    others = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda i: F.try_element_at("codes", i))
    dims = F.when(n > 1, F.array_join(others, ",")).otherwise(F.lit(""))
    extra = [*(["names", "codes"] if keep_dims else []), *per_line]
    long = d.select("table_name", "line_no", "last_dim", "cells", last_code.alias("_last"), dims.alias("dims"),
                    F.posexplode("fields").alias("_i", "_field"), *extra)
    by_time = F.col("last_dim") == "time"
    return long.select(
        "table_name", "line_no",
        F.when(by_time, F.col("_last")).otherwise(F.col("_field")).alias("time"),
        F.when(by_time, F.col("_field")).otherwise(F.col("_last")).alias("geo"),
        "dims", F.try_element_at("cells", (F.col("_i") + 2).cast("int")).alias("value"),
        *extra)


def filter_dimensions(obs: DataFrame) -> DataFrame:
    """Observations the import publishes: all-ages totals, known income groups, single countries.

    Needs ``observations(..., keep_dims=True)``.  Comparisons are exact and
    case-sensitive; a line without ``quant_inc`` is kept.
    """
    age = dim_value("age")
    quant = dim_value("quant_inc")
    keep = (age.eqNullSafe("TOTAL") & ~quant.eqNullSafe("UNK")
            & ~F.coalesce(F.col("geo").isin(*AGGREGATE_AREAS), F.lit(False)))
    return obs.where(keep).select("table_name", "line_no", "time", "geo", "dims", "value")


def decode_dimensions(dims: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace codes with labels from per-dimension code lists; unknown codes pass through.

    ``codes`` is ``(dim_name, code, label)``: a code means different things in
    different dimensions, so both columns are matched.
    """
    lookup = codes.select("dim_name", F.col("code").alias("dim_value"), "label")
    joined = join_lookup(dims, lookup, ["dim_name", "dim_value"], "left")
    return joined.select("table_name", "line_no", "dim_pos", "dim_name",
                         F.coalesce("label", "dim_value").alias("label"))


TEMPLATE_SLOT = r"\{([^{}]+)\}"


def assign_variable_ids(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Each data line's variable id from its table's template.

    ``templates`` is ``(table_name, template)``; ``{name}`` slots take the
    line's code of that dimension, then every ``_Total`` and ``_TOTAL`` is
    deleted.  A table without a template, or a slot naming a dimension the
    table lacks, gives a NULL variable and an ``error``.
    """
    d = data_lines(lines)
    t = join_lookup(d, templates, ["table_name"], "left")
    slots = F.regexp_extract_all("template", F.lit(TEMPLATE_SLOT), 1)
    pieces = F.split("template", TEMPLATE_SLOT, -1)

    def code_of(name):
        i = F.array_position("names", name)
        return F.when(i > 0, F.try_element_at("codes", i.cast("int")))

    values = F.transform(slots, code_of)
    missing = F.exists(values, lambda v: v.isNull())
    filled = F.array_join(F.zip_with(pieces, values, lambda p, v: F.concat(p, F.coalesce(v, F.lit("")))), "")
    cleaned = F.replace(F.replace(filled, F.lit("_Total"), F.lit("")), F.lit("_TOTAL"), F.lit(""))
    error = (F.when(F.col("template").isNull(), F.lit("no template for table"))
             .when(missing, F.lit("template names a missing dimension")))
    return t.select("table_name", "line_no", F.when(error.isNull(), cleaned).alias("variable"),
                    error.alias("error"))


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One observation per (table, dims, time, geo): the smallest raw text wins.

    Missing-value markers first become empty strings, so an empty value beats
    every number; text compares in binary order (``10.1`` before ``9.5``) and
    NULL comes last.  A map-side-combining ``min`` over a struct, so a key
    published many times is reduced before the shuffle.
    """
    v = F.when(F.col("value").isin(*MISSING_MARKERS), F.lit("")).otherwise(F.col("value"))
    keyed = obs.select("table_name", "dims", "time", "geo",
                       F.struct(v.isNull().alias("null_last"), v.alias("value"), "line_no").alias("k"))
    best = keyed.groupBy("table_name", "dims", "time", "geo").agg(F.min("k").alias("k"))
    return best.select("table_name", "dims", "time", "geo", F.col("k.line_no").cast("int").alias("line_no"),
                       F.col("k.value").alias("value"))


def propagate_quality_flags(deduped: DataFrame) -> DataFrame:
    """Mark whole series whose values carry definition (``d``) or reliability (``u``) flags."""
    w = Window.partitionBy("table_name", "dims", "geo")
    has_d = F.max(F.coalesce(F.col("value").contains(DEFINITION_FLAG[0]), F.lit(False)).cast("int")).over(w)
    has_u = F.max(F.coalesce(F.col("value").contains(RELIABILITY_FLAG[0]), F.lit(False)).cast("int")).over(w)
    method = (F.when(has_d == 1, F.lit(DEFINITION_FLAG[1])).when(has_u == 1, F.lit(RELIABILITY_FLAG[1]))
              .otherwise(F.lit("")))
    return deduped.select("table_name", "dims", "time", "geo", "value", method.alias("method"))


def flagged_number(c):
    """A value text as a number without its ``:``, ``u``, ``d`` and ``c`` marks; NULL if anything else is left."""
    rest = F.translate(c, FLAG_CHARACTERS, "")
    return F.when(rest.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), rest.try_cast("double"))


def reconcile_totals(lines: DataFrame) -> DataFrame:
    """What several tables, or one table twice, publish for the same figure: how often, and the least and greatest number.

    A figure is known by place, period and its other dimensions, without those
    that are ``TOTAL``.  So tables with different breakdowns meet in their totals.
    """
    last = F.size("names") - 1
    named = F.transform(F.slice("names", F.lit(1), last), lambda name, i: F.struct(
        name.alias("name"), F.coalesce(F.try_element_at("codes", i + 1), F.lit("")).alias("code")))
    broken_down = F.transform(F.filter(named, lambda d: d["code"] != "TOTAL"), lambda d: F.concat(d["name"], F.lit("="), d["code"]))
    found = observations(lines, statistic=F.array_join(F.array_sort(broken_down), ","))
    figure = ["statistic", "geo", "time"]
    numbers = (found.where(F.col("geo").isNotNull() & F.col("time").isNotNull())
               .select(*figure, "table_name", flagged_number("value").alias("number")).where("number IS NOT NULL"))
    by_table = numbers.groupBy(*figure, "table_name").agg(
        F.count("*").alias("figures"), F.min("number").alias("low"), F.max("number").alias("high"))
    return by_table.groupBy(*figure).agg(
        F.count("*").alias("tables"), F.sum("figures").alias("figures"), F.min("low").alias("min_value"),
        F.max("high").alias("max_value")).where("figures >= 2")


def clean_flagged_values(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flagged value text as numbers; rows with an unknown flag go to a rejects table.

    Every ``:``, space, ``u``, ``d`` and ``c`` is removed; an empty rest is
    dropped; a plain decimal becomes the observation; anything else (``b``,
    ``e``, ``p`` flags) is rejected.
    """
    rest = F.translate("value", FLAG_CHARACTERS, "")
    kept = flagged.where(rest.isNotNull() & (rest != ""))
    number = flagged_number("value")
    ok = number.isNotNull()
    out = kept.select("table_name", "dims", "time", "geo",
                      number.alias("observation"), "method",
                      F.when(ok, F.lit("ok")).otherwise(F.lit("reject")).alias("status"),
                      F.col("value").alias("raw_value"))
    good = out.where(F.col("status") == "ok").drop("raw_value")
    rejects = out.where(F.col("status") == "reject")
    return good, rejects


def map_country_codes(obs: DataFrame, places: DataFrame) -> DataFrame:
    """Two-letter country codes as place ids; unknown codes pass through.

    The country lookup holds one row per country code, a bounded table.
    """
    countries = places.where(F.col("kind") == "country").groupBy("country_code").agg(
        F.min("place_id").alias("place_id")).withColumnRenamed("country_code", "geo")
    joined = join_lookup(obs, countries, ["geo"], "left")
    return joined.select("table_name", "line_no", "time", "geo", F.coalesce("place_id", "geo").alias("geo_id"))


# ---------------------------------------------------------------------------
# Variable definitions ("nodes"): property lists keyed by node id.

def variable_nodes(variables: DataFrame, rules: DataFrame, rewrites: Sequence[tuple[str, str]] = (),
                   suppresses: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Per distinct variable id, a definition node.

    The text after ``_In_`` is the denominator.  Both parts are cut into tokens
    at ``_``; every rule ``(needle, property, value_template)`` whose needle is
    a substring of a token sets that property (the last such token wins, the
    denominator's after all others), with ``{value}`` in the template replaced
    by the token.  The display name is the tokens spaced at capitals, ending in
    ``Population``.

    ``rewrites`` are pairs of a pattern and its replacement, applied to the
    values in turn.  ``suppresses`` are pairs of properties: a node with the
    first one goes without the second.

    Output: ``(node_id, props array<struct<pos, key, value>>)``.
    """
    v = variables.select(F.col("variable").alias("node_id")).where(F.col("node_id").isNotNull()).distinct()
    numerator = F.substring_index("node_id", "_In_", 1)
    denominator = F.when(F.col("node_id").contains("_In_"), F.expr("substring_index(node_id, '_In_', -1)"))
    parts = F.concat(F.split(numerator, "_"), F.coalesce(F.split(denominator, "_"), F.array().cast("array<string>")))
    tokens = v.select("node_id", F.posexplode(parts).alias("tpos", "token"))
    matched = tokens.join(F.broadcast(rules), F.col("token").contains(F.col("needle")))
    props = matched.groupBy("node_id", "property").agg(
        F.max_by(F.struct("value_template", "token"), "tpos").alias("m"))
    value = F.replace(F.col("m.value_template"), F.lit("{value}"), F.col("m.token"))
    for pattern, new in rewrites:
        value = F.regexp_replace(value, pattern, new)
    props = props.select("node_id", F.struct(
        F.lit(10).alias("pos"), F.col("property").alias("key"), value.alias("value")).alias("p"))
    rule_props = props.groupBy("node_id").agg(F.collect_list("p").alias("rule_props"))
    for present, dropped in suppresses:
        rule_props = rule_props.withColumn("rule_props", without_property(present, dropped))
    words = F.filter(F.split(numerator, "_"), lambda t: ~t.isin("Count", "Person", "Percent"))
    name = F.concat(F.when(numerator.startswith("Percent"), F.lit("Percentage ")).otherwise(F.lit("")),
                    F.regexp_replace(F.array_join(words, ", "), r"(\w)([A-Z])", "$1 $2"),
                    F.when(denominator.isNotNull(), F.concat(F.lit(" Among "),
                           F.regexp_replace(F.array_join(F.split(denominator, "_"), ", "), r"(\w)([A-Z])", "$1 $2"))),
                    F.lit(" Population"))
    fixed = F.array(
        F.struct(F.lit(0).alias("pos"), F.lit("typeOf").alias("key"), F.lit("dcs:StatisticalVariable").alias("value")),
        F.struct(F.lit(1).alias("pos"), F.lit("populationType").alias("key"), F.lit("dcs:Person").alias("value")),
        F.struct(F.lit(2).alias("pos"), F.lit("statType").alias("key"), F.lit("dcs:measuredValue").alias("value")),
        F.struct(F.lit(3).alias("pos"), F.lit("measuredProperty").alias("key"), F.lit("dcs:count").alias("value")),
        F.struct(F.lit(4).alias("pos"), F.lit("measurementDenominator").alias("key"),
                 F.concat(F.lit("dcs:"), denominator).alias("value")),
        F.struct(F.lit(99).alias("pos"), F.lit("name").alias("key"),
                 F.concat(F.lit('"'), name, F.lit('"')).alias("value")))
    base = v.select("node_id", F.filter(fixed, lambda p: p.getField("value").isNotNull()).alias("fixed"))
    out = base.join(rule_props, "node_id", "left")
    props_all = F.array_sort(F.concat("fixed", F.coalesce("rule_props", F.array().cast(
        "array<struct<pos:int,key:string,value:string>>"))))
    return out.select("node_id", props_all.alias("props"))


def without_property(present: str, dropped: str):
    """``rule_props`` without the property ``dropped`` where ``present`` is among them."""
    others = F.filter("rule_props", lambda p: p["key"] != dropped)
    return F.when(F.array_contains("rule_props.key", present), others).otherwise(F.col("rule_props"))


def denominator_ids(nodes: DataFrame) -> DataFrame:
    """Distinct denominators referenced by nodes, as node ids."""
    refs = nodes.select(F.explode("props").alias("p")).where(F.col("p.key") == "measurementDenominator")
    return refs.select(F.regexp_replace("p.value", r"^dcs:", "").alias("node_id")).distinct()


def missing_denominators(nodes: DataFrame, known: DataFrame) -> DataFrame:
    """Denominator ids referenced by nodes that are not yet defined, sorted."""
    return denominator_ids(nodes).join(known.select("node_id"), "node_id", "left_anti").orderBy("node_id")


def denominator_nodes(ids: DataFrame, rules: DataFrame) -> DataFrame:
    """Nodes for undefined denominators: the first matching rule per token, names start ``Population: ``."""
    tokens = ids.select("node_id", F.posexplode(F.split("node_id", "_")).alias("tpos", "token"))
    ranked = rules.withColumn("_rule", F.monotonically_increasing_id())
    matched = tokens.join(F.broadcast(ranked), F.col("token").contains(F.col("needle")))
    first = matched.groupBy("node_id", "tpos", "token").agg(
        F.min_by(F.struct("property", "value_template"), "_rule").alias("r"))
    props = first.select("node_id", F.struct(
        (F.col("tpos") + 10).cast("int").alias("pos"), F.col("r.property").alias("key"),
        F.replace(F.col("r.value_template"), F.lit("{value}"), F.col("token")).alias("value")).alias("p"))
    rule_props = props.groupBy("node_id").agg(F.collect_list("p").alias("rule_props"))
    words = F.filter(F.split("node_id", "_"), lambda t: ~t.isin("Count", "Person"))
    name = F.concat(F.lit('"Population: '),
                    F.regexp_replace(F.array_join(words, ", "), r"(\w)([A-Z])", "$1 $2"), F.lit('"'))
    fixed = F.array(
        F.struct(F.lit(0).alias("pos"), F.lit("typeOf").alias("key"), F.lit("dcs:StatisticalVariable").alias("value")),
        F.struct(F.lit(1).alias("pos"), F.lit("populationType").alias("key"), F.lit("dcs:Person").alias("value")),
        F.struct(F.lit(2).alias("pos"), F.lit("statType").alias("key"), F.lit("dcs:measuredValue").alias("value")),
        F.struct(F.lit(3).alias("pos"), F.lit("measuredProperty").alias("key"), F.lit("dcs:count").alias("value")),
        F.struct(F.lit(999).alias("pos"), F.lit("name").alias("key"), name.alias("value")))
    out = ids.select("node_id", fixed.alias("fixed")).join(rule_props, "node_id", "left")
    props_all = F.array_sort(F.concat("fixed", F.coalesce("rule_props", F.array().cast(
        "array<struct<pos:int,key:string,value:string>>"))))
    return out.select("node_id", props_all.alias("props"))


def node_text(nodes: DataFrame) -> DataFrame:
    """Each node as a ``key: value`` block, first line ``Node: dcid:<id>``."""
    lines = F.transform("props", lambda p: F.concat(p.getField("key"), F.lit(": "), p.getField("value")))
    block = F.concat(F.lit("Node: dcid:"), F.col("node_id"), F.lit("\n"), F.array_join(lines, "\n"))
    return nodes.select("node_id", block.alias("text"))


def decode_codes(data: DataFrame, codes: DataFrame) -> DataFrame:
    """Data lines with each dimension code replaced by its label (unknown codes kept)."""
    cells = data.select("table_name", "line_no", F.posexplode("names").alias("dim_pos", "dim_name"),
                        F.col("codes"))
    cells = cells.select("table_name", "line_no", "dim_pos", "dim_name",
                         F.try_element_at("codes", (F.col("dim_pos") + 1).cast("int")).alias("dim_value"))
    decoded = decode_dimensions(cells, codes)
    regrouped = decoded.groupBy("table_name", "line_no").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("dim_pos", "label"))), lambda s: s.getField("label")).alias("labels"))
    return data.join(regrouped, ["table_name", "line_no"], "left")


def statistical_import(lines: DataFrame, places: DataFrame, codes: DataFrame,
                       templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw wide lines to clean long observations ``(time, geo, variable, observation, method)``.

    The order matters and follows the import: keep all-ages totals and known
    income groups, decode codes, build variable ids from the table template,
    go long, drop aggregate areas, blank missing markers, keep one value per
    (variable, time, place), flag whole series, read numbers, map country
    codes.  Returns the observations and the rejected values.
    """
    data = data_lines(lines)
    data = data.where(dim_value("age").eqNullSafe("TOTAL") & ~dim_value("quant_inc").eqNullSafe("UNK"))
    # Places and times lie in the last dimension: their codes meet no code list.
    other_codes = codes.where(~F.lower("dim_name").isin("geo", "time"))
    data = decode_codes(data, other_codes).withColumn("codes", F.coalesce("labels", "codes"))
    data = join_lookup(data, templates, ["table_name"], "left")
    slots = F.regexp_extract_all("template", F.lit(TEMPLATE_SLOT), 1)
    pieces = F.split("template", TEMPLATE_SLOT, -1)
    values = F.transform(slots, lambda name: F.when(F.array_position("names", name) > 0, F.try_element_at(
        "codes", F.array_position("names", name).cast("int"))))
    filled = F.array_join(F.zip_with(pieces, values, lambda p, v: F.concat(p, F.coalesce(v, F.lit("")))), "")
    variable = F.replace(F.replace(filled, F.lit("_Total"), F.lit("")), F.lit("_TOTAL"), F.lit(""))
    data = data.withColumn("variable", F.when(~F.exists(values, lambda v: v.isNull()), variable)).where(
        F.col("variable").isNotNull())
    n = F.size("names")
    by_time = F.col("last_dim") == "time"
    long = data.select("variable", "last_dim", "cells", F.try_element_at("codes", n).alias("_last"),
                       F.posexplode("fields").alias("_i", "_field"))
    obs = long.select(
        F.lit("all").alias("table_name"), F.col("variable").alias("dims"),
        F.when(by_time, F.col("_last")).otherwise(F.col("_field")).alias("time"),
        F.when(by_time, F.col("_field")).otherwise(F.col("_last")).alias("geo"),
        F.try_element_at("cells", (F.col("_i") + 2).cast("int")).alias("value"),
        F.lit(0).alias("line_no"))
    obs = obs.where(~F.coalesce(F.col("geo").isin(*AGGREGATE_AREAS), F.lit(False)))
    good, rejects = clean_flagged_values(propagate_quality_flags(dedupe_observations(obs)))
    countries = places.where(F.col("kind") == "country").groupBy("country_code").agg(
        F.min("place_id").alias("place_id")).withColumnRenamed("country_code", "geo")
    mapped = join_lookup(good, countries, ["geo"], "left")
    out = mapped.select("time", F.coalesce("place_id", "geo").alias("geo"), F.col("dims").alias("variable"),
                        "observation", "method")
    return out, rejects
