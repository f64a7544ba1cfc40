"""Resolve the operator names on plaza pages to companies.

Spellings of a company differ in case, punctuation, accents, honorific prefix and legal form. They are matched
on a normalized key rather than by fuzzy matching: unrelated operators can be a single letter apart, and merging
their holdings would be worse than listing one company twice.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.html import decode_basic_entities
from plazaflow.functions.numbers import safe_divide, parse_integer
from plazaflow.functions.text import normalize_whitespace
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.newest import FETCH_ORDER, get_latest_per_key
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

# Patterns for parsing company names: honorific prefixes, legal forms and joint venture notation.
HONORIFIC_PREFIX_PATTERN = r"(?i)\A(?:m/s\b\.?|messrs\b\.?)\s*"
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "limited",
    "llp",
    "ltd",
    "plc",
    "private",
    "pvt",
    "p ltd",
)
VENTURE_MARKER_PATTERN = (
    r"[(<\[]?\b(?:jv|j\.v|joint venture(?: of)?|consortium(?: of)?)\b\.?[)>\]]?"
)
VENTURE_CONNECTOR_PATTERN = (
    r"\b(?:jointly with|in (?:association|consortium|joint venture|jv) with)\b"
)
MEMBER_SEPARATOR = r"[,;+]| & | and | - | / "
# Words that can follow "&" within a single company name, and the maximum separators assumed in one name.
FAMILY_SUFFIX_PATTERN = r"(?:associates|bros|brothers|daughters|partners|sons?)\b"
SEPARATORS_IN_NAME = 3

_LEGAL_FORM_PATTERN = f"(?:{'|'.join(LEGAL_FORMS)})"
_NAME_END_PATTERN = rf"\b{_LEGAL_FORM_PATTERN}\b\.?"
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", c)[0].isascii()
)
_UNACCENTED = "".join(
    unicodedata.normalize("NFD", character)[0] for character in _ACCENTED
)


def company_key(name: Column) -> Column:
    """Return the normalized key shared by all spellings of a company, or an empty string if the text names none."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(name), _ACCENTED, _UNACCENTED), r"[\u0300-\u036f']", ""
    )
    words = F.trim(
        F.regexp_replace(
            F.replace(unaccented, F.lit("&"), F.lit(" and ")),
            r"[^\p{L}\p{M}\p{N}]+",
            " ",
        )
    )
    return F.replace(
        F.regexp_replace(
            words, rf"\Athe |(?: and)?(?:(?:\A| ){_LEGAL_FORM_PATTERN}\b)++\z", ""
        ),
        F.lit(" "),
    )


def _split_on_unambiguous_boundaries(text: Column) -> Column:
    """Insert newlines at unambiguous company boundaries: joint venture keywords, and separators between legal forms.

    Text after a comma or dash that follows a legal form or venture marker is treated as a location or contract
    package and dropped, unless it contains another legal form or joint venture keyword.
    """
    terminator = f"{_NAME_END_PATTERN}|{VENTURE_MARKER_PATTERN}"
    text = F.regexp_replace(
        text,
        rf"(?i)({terminator})(?:,| - )(?!.*?(?:{terminator}|{VENTURE_CONNECTOR_PATTERN})).*",
        "$1",
    )
    text = F.regexp_replace(
        text, f"(?i){VENTURE_CONNECTOR_PATTERN}|{VENTURE_MARKER_PATTERN}", "\n"
    )
    return F.regexp_replace(
        text,
        f"(?i)({_NAME_END_PATTERN})(?:{MEMBER_SEPARATOR})+(?=.*?{_NAME_END_PATTERN})",
        "$1\n",
    )


def _parse_members(lines: Column) -> Column:
    def parse_member(line: Column) -> Column:
        name = F.regexp_replace(
            F.btrim(line, F.lit(' ",')), HONORIFIC_PREFIX_PATTERN, ""
        )
        return F.struct(
            company_key(name).alias("company_key"), name.alias("written_as")
        )

    return F.filter(
        F.transform(F.split(lines, "\n"), parse_member),
        lambda candidate: candidate["company_key"] != "",
    )


def _with_members(names: DataFrame) -> DataFrame:
    """Add a ``members`` array of the companies in each ``concessionaire``, with the lead company first.

    A name that is marked as a joint venture but parses as one company is split on its remaining separators.
    Adjacent fragments stay together if they match a company that also appears as a sole operator.
    """
    text = normalize_whitespace(decode_basic_entities(F.col("concessionaire")))
    parsed_columns = {
        "members": _parse_members(_split_on_unambiguous_boundaries(text)),
        "is_marked": text.rlike(f"(?i){VENTURE_MARKER_PATTERN}"),
    }
    parsed = materialize(names.withColumns(parsed_columns))
    has_one_member = F.array_size("members") == 1
    first_member = F.get("members", 0)
    needs_split = has_one_member & F.col("is_marked")
    sole_operators = (
        parsed.filter(has_one_member & ~needs_split)
        .select(first_member["company_key"].alias("company_key"))
        .distinct()
    )

    separator_lookahead = f"(?i)(?=(?:{MEMBER_SEPARATOR})(?!{FAMILY_SUFFIX_PATTERN}))"
    ventures = parsed.filter(needs_split).withColumn(
        "fragments", F.split(first_member["written_as"], separator_lookahead)
    )
    first = F.col("first")
    last = F.col("last")
    max_index = F.array_size("fragments") - 1
    leading_separator = rf"(?i)\A(?:{MEMBER_SEPARATOR})"
    span_text = F.regexp_replace(
        F.array_join(F.slice("fragments", first + 1, last - first + 1), ""),
        leading_separator,
        "",
    )
    matched_spans = (
        ventures.withColumn("first", F.explode(F.sequence(F.lit(0), max_index)))
        .withColumn(
            "last",
            F.explode(
                F.sequence(first, F.least(first + SEPARATORS_IN_NAME, max_index))
            ),
        )
        .filter(last > first)
        .withColumn("company_key", company_key(span_text))
        .join(sole_operators, "company_key", "left_semi")
    )
    inner_separators = F.flatten(F.collect_list(F.sequence(first + 1, last)))
    protected_positions = matched_spans.groupBy("concessionaire").agg(
        inner_separators.alias("joined")
    )

    def mark_boundary(fragment: Column, position: Column) -> Column:
        on_new_line = F.regexp_replace(fragment, leading_separator, "\n")
        return F.when(F.array_contains("joined", position), fragment).otherwise(
            on_new_line
        )

    members = _parse_members(F.array_join(F.transform("fragments", mark_boundary), ""))
    split_ventures = ventures.join(
        protected_positions, "concessionaire", "left"
    ).select(*names.columns, members.alias("members"))
    return split_ventures.union(
        parsed.filter(~needs_split).select(*split_ventures.columns)
    )


def resolve_operators(revenue: DataFrame) -> DataFrame:
    """Return one row per operator name and member company, with its ``role``: ``sole``, ``lead`` or ``partner``.

    ``company_name`` is the company's most common spelling. A name that contains no company, such as ``-``, keeps
    a row with null company columns.
    """
    by_operator = revenue.dropna(subset=["concessionaire"]).groupBy("concessionaire")
    mentions = materialize(
        _with_members(by_operator.agg(F.countDistinct("plaza_num").alias("plazas")))
        .withColumn("keys", F.col("members.company_key"))
        .select("*", F.posexplode_outer("members").alias("position", "member"))
        .filter(
            F.col("position").eqNullSafe(
                F.array_position("keys", F.col("member.company_key")) - 1
            )
        )
        .withColumn("size", F.array_size(F.array_distinct("keys")))
        .select("concessionaire", "plazas", "position", "member.*", "size")
    )
    written_as = F.col("written_as")
    spelling_priority = F.struct(
        -F.col("plazas"), written_as == F.upper(written_as), written_as
    )
    canonical_names = (
        mentions.groupBy("company_key", written_as)
        .agg(F.sum("plazas").alias("plazas"))
        .groupBy("company_key")
        .agg(F.min_by(written_as, spelling_priority).alias("company_name"))
    )
    position = F.col("position")
    role = (
        F.when(F.col("size") == 1, "sole")
        .when(position == 0, "lead")
        .when(position > 0, "partner")
    )
    return join_group_values(mentions, canonical_names, ["company_key"]).select(
        "concessionaire", "company_key", "company_name", role.alias("role"), "plazas"
    )


def get_lead_companies(revenue: DataFrame) -> DataFrame:
    """Return a lookup with one row per operator name, so joining on it neither drops nor duplicates rows.

    A joint venture maps to its lead company and lists the others as ``partners``. ``plazas`` counts the distinct
    plaza numbers ever seen under the name, and ``company_plazas`` those under any name that the company leads.
    """
    members = resolve_operators(revenue)
    is_partner = F.col("role").eqNullSafe("partner")
    partners = F.sort_array(F.collect_list(F.when(is_partner, F.col("company_name"))))
    lead_companies = materialize(
        members.groupBy("concessionaire").agg(
            *(
                F.max(F.when(~is_partner, F.col(name))).alias(name)
                for name in ("company_key", "company_name")
            ),
            F.bool_or(is_partner).alias("is_joint_venture"),
            F.when(F.bool_or(is_partner), F.array_join(partners, " | ")).alias(
                "partners"
            ),
            F.max("plazas").alias("plazas"),
        )
    )
    plaza_counts = (
        revenue.select("concessionaire", "plaza_num")
        .distinct()
        .join(lead_companies, "concessionaire")
        .dropna(subset=["company_key"])
        .groupBy("company_key")
        .agg(F.countDistinct("plaza_num").alias("company_plazas"))
    )
    return join_group_values(lead_companies, plaza_counts, ["company_key"], "left")


def aggregate_holdings(revenue: DataFrame) -> DataFrame:
    """Aggregate holdings per company from each plaza's latest page, attributing joint venture revenue to the lead."""
    facts = revenue.select(
        "plaza_num", *FETCH_ORDER, "concessionaire", "cumulative_toll_revenue_cr"
    )
    operator_totals = (
        get_latest_per_key(facts, ["plaza_num"])
        .groupBy("concessionaire")
        .agg(
            F.count("*").alias("held"),
            F.sum(parse_integer(F.col("cumulative_toll_revenue_cr"))).alias(
                "collected"
            ),
        )
    )
    role = F.col("role")
    companies = materialize(
        resolve_operators(revenue)
        .filter(role.isNotNull())
        .join(operator_totals, "concessionaire")
        .groupBy("company_key", "company_name")
        .agg(
            *(
                F.sum(F.when(role == name, F.col("held")).otherwise(0)).alias(
                    f"{name}_plazas"
                )
                for name in ("sole", "lead", "partner")
            ),
            F.zeroifnull(F.sum(F.when(role != "partner", F.col("collected")))).alias(
                "revenue_cr"
            ),
        )
    )
    return companies.withColumn(
        "revenue_share",
        safe_divide("revenue_cr", companies.agg(F.sum("revenue_cr")).scalar()),
    )


def operator_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operator name to its company, resolving spelling variants, legal forms and joint ventures."""
    return get_lead_companies(Dataset(spark, data_dir).revenue.read())


def company_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's current plazas and revenue, as a sole operator or in joint ventures."""
    return aggregate_holdings(Dataset(spark, data_dir).revenue.read())
