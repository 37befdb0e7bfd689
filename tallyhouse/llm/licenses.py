"""Detect the license of each file in a directory tree using only built-in Spark functions.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors, computed
as a join on terms. A file that declares no license inherits from the nearest directory with a license file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import get_template_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import transient_shuffles
from tallyhouse.sources.tables import Scratch, literal_table, store

# SPDX value for a license that could not be determined.
UNRECOGNIZED = "NOASSERTION"

# Matches file names such as LICENSE, LICENCE-MIT.md and COPYING.LESSER, but not license.py.
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]*(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
)

# Prefilter: only text containing one of these keywords is compared. Every template contains at least one.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|creative commons|\bcc(0|[ -]by)\b"

# Matches a block comment, a docstring or consecutive line comments. Possessive quantifiers keep matching linear.
COMMENT_PATTERN = "|".join(
    [
        r"(?m)^[ \t]*+/\*(?:[^*]++|\*(?!/))*+",
        r"^[ \t]*+<!--(?:[^-]++|-(?!->))*+",
        r'^[ \t]*+"""(?:[^"]++|"(?!""))*+"{0,3}',
        r"(?:^[ \t]*+(?:#|//|--|;|%).*+\R?+)++",
    ]
)

# Matches a word or a full version number.
WORD_PATTERN = r"[0-9]++(?:\.[0-9]++)*+|\p{L}++"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    path: str = "path",
    text: str = "text",
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return one row per file with its id, ``path``, ``license``, ``similarity``, ``origin`` and ``stated_in``.

    ``templates`` has ``license`` and ``text`` columns, with any number of rows per license, and defaults
    to ``license_templates``. Terms are word unigrams and bigrams. IDF is computed over the template
    licenses, so a file's match does not depend on the other files.

    A header is any line or comment that mentions licensing, anywhere in the text. License files are also
    compared in full and by paragraph. Each of these notices is matched to its most similar template.
    Among a file's matches of at least ``min_similarity``, the one with the largest TF-IDF projection
    onto its template is selected.

    ``origin`` is 'header' or 'license_file' when the file declares its own license. It is 'inherited' when
    ``stated_in`` is a license file in the nearest enclosing directory that has one. An unmatched license
    file resolves to ``NOASSERTION`` and overrides those higher up the tree. Ties are broken by license,
    then by path, in code point order.

    The four result columns are null when no license applies. Null or empty text declares no license, and
    a file with a null path inherits none. Empty and '.' path segments are ignored. Duplicate input rows
    produce duplicate output rows.
    """
    spark = files.sparkSession
    if templates is None:
        templates = literal_table(
            spark, get_template_rows(), "license string, text string"
        )
    rows = files.select(id_column, path, text).toDF("id", "path", "text")
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    rows = rows.withColumn("parts", path_parts).withColumns(
        {
            "directory": F.array_join(
                F.slice("parts", 1, F.greatest(F.size("parts") - 1, F.lit(0))), "/"
            ),
            "is_license_file": F.coalesce(
                F.try_element_at("parts", F.lit(-1)).rlike(LICENSE_FILE_PATTERN),
                F.lit(False),
            ),
        }
    )

    with transient_shuffles(spark), Scratch(spark) as scratch:
        with_notices = rows.select(
            "id",
            "path",
            "directory",
            "is_license_file",
            _extract_notices().alias("notices"),
        )
        scanned = scratch.keep(
            with_notices.withColumn("row", F.monotonically_increasing_id())
        )
        notices = scanned.select("row", F.explode("notices").alias("text")).withColumn(
            "notice", F.xxhash64("text")
        )
        matches = _match_templates(
            notices.select("notice", "text").distinct(), templates, scratch
        )
        matches = scratch.keep(matches.filter(F.col("similarity") >= min_similarity))
        best_match = F.min_by(
            F.struct("license", "similarity"), F.struct(-F.col("evidence"), "license")
        )
        file_matches = (
            lookup_join(notices.drop("text"), matches, "notice", "inner")
            .groupBy("row")
            .agg(best_match.alias("best"))
        )

        fallback_license = F.when(F.col("is_license_file"), UNRECOGNIZED)
        declared_licenses = scratch.keep(
            scanned.drop("notices")
            .join(file_matches, "row", "left")
            .withColumns(
                {
                    "license": F.coalesce("best.license", fallback_license),
                    "similarity": F.col("best.similarity"),
                }
            )
            .drop("row", "best")
        )
        origin = F.when(F.col("is_license_file"), "license_file").otherwise("header")
        resolved_license = F.when(
            F.col("license").isNotNull(), _build_license_struct(origin)
        ).otherwise(F.col("inherited"))
        return store(
            lookup_join(
                declared_licenses,
                _resolve_inherited_licenses(declared_licenses, scratch),
                "directory",
            )
            .select(
                F.col("id").alias(id_column), "path", resolved_license.alias("verdict")
            )
            .select(id_column, "path", "verdict.*")
        )


def _extract_notices() -> Column:
    """Extract the distinct snippets of a file's text that may declare a license."""
    text = F.col("text")
    headers = F.concat(
        F.split(text, r"\R"), F.regexp_extract_all(text, F.lit(COMMENT_PATTERN), 0)
    )
    full_text_and_paragraphs = F.concat(F.array(text), F.split(text, r"\n\s*\n"))
    snippets = F.when(
        F.col("is_license_file"), F.concat(headers, full_text_and_paragraphs)
    ).otherwise(headers)
    return F.when(
        text.rlike(LICENSE_KEYWORD_PATTERN),
        F.array_distinct(
            F.filter(snippets, lambda snippet: snippet.rlike(LICENSE_KEYWORD_PATTERN))
        ),
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear (1 + log) ``frequency`` of each ``term`` in each text."""
    tokenized = texts.select(
        *keys,
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words"),
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    terms = tokenized.select(
        *keys, F.explode(F.concat("words", bigrams)).alias("term")
    ).filter("term IS NOT NULL")
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _match_templates(
    notices: DataFrame, templates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``license``, ``similarity`` and ``evidence`` of the most similar template for each ``notice``.

    ``evidence`` is the scalar projection of the notice's TF-IDF vector onto the template's.
    """
    distinct_templates = templates.select("license", "text").dropna().distinct()
    template_tf = scratch.keep(
        _compute_term_frequencies(
            distinct_templates.withColumn("template", F.xxhash64("license", "text")),
            "license",
            "template",
        )
    )
    num_licenses = template_tf.select("license").distinct().count()
    licenses_per_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    tfidf = F.col("frequency") * F.col("rarity")
    inverted_index = scratch.keep(
        template_tf.withColumn("rarity", F.log1p(num_licenses / licenses_per_term))
        .withColumn(
            "share",
            tfidf / F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "rarity")
        .agg(F.collect_list(F.struct("license", "template", "share")).alias("postings"))
    )

    # Out-of-vocabulary terms are mostly names and years. They lower the similarity, but are weighted like common terms.
    notice_tf = scratch.keep(_compute_term_frequencies(notices, "notice"))
    weighted = lookup_join(notice_tf, inverted_index, "term").fillna({"rarity": 1.0})
    with_norm = weighted.withColumn(
        "length", F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("notice")))
    )
    # Scores are rounded so that sums differing only in floating-point addition order compare as ties.
    projection = F.sum(tfidf * F.col("share"))
    best_match = F.min_by(
        F.struct("license", "similarity", "evidence"),
        F.struct(-F.col("similarity"), "license"),
    )
    return (
        with_norm.select(
            "notice", "length", "frequency", "rarity", F.inline("postings")
        )
        .groupBy("notice", "length", "license", "template")
        .agg(
            F.round(projection / F.col("length"), 9).alias("similarity"),
            F.round(projection, 9).alias("evidence"),
        )
        .groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _resolve_inherited_licenses(
    declared_licenses: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``inherited`` license for each ``directory`` with a license file in it or in an ancestor."""
    sort_key = F.struct(F.col("license") == UNRECOGNIZED, "license", "path")
    directory_licenses = scratch.keep(
        declared_licenses.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(_build_license_struct(F.lit("inherited")), sort_key).alias(
                "inherited"
            )
        )
    )
    # Expand ancestors per directory rather than per file, since there are far fewer directories.
    path_parts = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.size(path_parts))
    prefixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/")
    )
    directories = scratch.keep(
        declared_licenses.select("directory").dropna().distinct()
    )
    ancestors = directories.withColumn("ancestor", F.explode(prefixes))
    nearest_license = F.max_by("inherited", F.length("ancestor")).alias("inherited")
    return (
        lookup_join(ancestors, directory_licenses, "ancestor", "inner")
        .groupBy("directory")
        .agg(nearest_license)
    )


def _build_license_struct(origin: Column) -> Column:
    return F.struct(
        "license",
        "similarity",
        origin.alias("origin"),
        F.col("path").alias("stated_in"),
    )
