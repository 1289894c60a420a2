"""Filter documents by licence policy based on licence scan matches, using only DataFrame operations."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, max_by, struct, when

from motecast.llm.documents import anti_join_documents, semi_join_documents
from motecast.llm.license_scan import scan_licenses
from motecast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Labels of the built-in licences that require at most attribution.
PERMISSIVE_LICENSES = ("apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense")

# This phrase often precedes a licence grant, so it only applies when a document has no other claim.
_ALL_RIGHTS_RESERVED = "all-rights-reserved"


@dataclass(frozen=True)
class LicensePolicy:
    """Permits a document if all of its licence claims scoring at least ``min_score`` are in ``allowed``.

    Documents with no such claim are permitted unless ``require_license`` is set.
    """

    allowed: Collection[str] = PERMISSIVE_LICENSES
    min_score: float = 0.0
    require_license: bool = False


def find_license_claims(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return one row per licence reference, with ``doc_id``, ``text_hash``, ``first_word``, ``label`` and ``score``.

    When several templates match at the same position, the label comes from the one with the longest first
    key phrase and the score is the maximum. For example, "Licensed under CC BY-NC" yields a high-confidence
    cc-by-nc claim and no cc-by claim. Ties go to the earlier template. See ``scan_licenses`` for input handling.
    """
    phrase_lengths = lit(
        [len(template.key_phrases[0][1]) for template in templates]
    ).cast("array<int>")
    precedence = struct(
        phrase_lengths[col("template")].alias("length"),
        (-col("template")).alias("earliness"),
    )
    by_position = scan_licenses(documents, templates).matches.groupBy(
        "doc_id", "text_hash", "first_word"
    )
    return by_position.agg(
        max_by("label", precedence).alias("label"), F.max("score").alias("score")
    )


def filter_by_license(
    documents: DataFrame,
    policy: LicensePolicy = LicensePolicy(),
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Return the documents permitted by ``policy``, preserving all columns.

    Null and empty texts have no claims, and long texts are scanned in full. Duplicate rows are kept or
    dropped together. A null id is treated as a regular id. Empty input produces empty output.
    """
    claims = find_license_claims(documents, templates).where(
        col("score") >= policy.min_score
    )
    is_allowed = col("label").isin(list(policy.allowed))
    all_grants_allowed = every(when(col("label") != _ALL_RIGHTS_RESERVED, is_allowed))
    decisions = claims.groupBy("doc_id", "text_hash").agg(
        coalesce(all_grants_allowed, every(is_allowed)).alias("permitted")
    )
    if policy.require_license:
        return semi_join_documents(documents, decisions.where("permitted"))
    return anti_join_documents(documents, decisions.where("NOT permitted"))
