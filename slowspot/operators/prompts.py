"""Build chat requests for the notebooks in an inventory."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.operators.grouping import salted_join
from slowspot.scratch import materialize
from slowspot.vocabulary import CATEGORIES, IMPACTS, MAX_SEVERITY, MIN_SEVERITY

# Default completion token limit and sampling temperature.
MAX_TOKENS = 8192
TEMPERATURE = 0.1

_PLACEHOLDERS = {"{language}": "language", "{code}": "code_content"}


@dataclass(frozen=True)
class PromptTemplate:
    """System and user prompt text. Only ``{language}`` and ``{code}`` are placeholders."""

    system_text: str
    user_template: str

    def messages(self) -> Column:
        """Build the system and user messages for an inventory row.

        The template is split on its placeholders first, so substituted text is never re-expanded.
        """
        parts = re.split(
            f"({'|'.join(map(re.escape, _PLACEHOLDERS))})", self.user_template
        )
        user_text = F.concat(
            *(
                F.col(_PLACEHOLDERS[p]) if p in _PLACEHOLDERS else F.lit(p)
                for p in parts
            )
        )
        return F.array(
            _build_message("system", F.lit(self.system_text)),
            _build_message("user", user_text),
        )


DEFAULT_TEMPLATE = PromptTemplate(
    system_text="You tune Apache Spark jobs. Your whole answer is one JSON object.",
    user_template=(
        "Below is a {language} notebook. Say what will make it slow on large data, and repair it.\n"
        "<notebook>\n{code}\n</notebook>\n"
        "Use these keys:\n"
        "- issues: a list with one object per problem, holding its category (one of "
        f"{', '.join(CATEGORIES)}), a description, and a severity from {MIN_SEVERITY} (harmless) "
        f"to {MAX_SEVERITY} (breaks the job)\n"
        "- reasoning: a short account of the problems and their repairs\n"
        "- optimized_code: the entire repaired notebook as runnable PySpark, free of markup and of "
        "remarks about your changes\n"
        f"- estimated_impact: how much the repairs gain, one of {', '.join(IMPACTS)}"
    ),
)


def find_template(templates: DataFrame, name: str) -> PromptTemplate | None:
    """Look up a template by name, returning None if it does not exist."""
    row = templates.filter(F.col("template_name") == name).first()
    return row and PromptTemplate(row["system_text"], row["user_template"])


def render_prompts(
    inventory: DataFrame,
    template: PromptTemplate,
    max_tokens: int = MAX_TOKENS,
    temperature: float = TEMPERATURE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one request per inventory row, containing the notebook's full source code."""
    return inventory.select(
        "notebook_id",
        "notebook_path",
        *keep,
        template.messages().alias("messages"),
        F.lit(max_tokens).alias("max_tokens"),
        F.lit(float(temperature)).alias("temperature"),
    )


def source_digest() -> Column:
    """Hash language and source with SHA-256 to compare notebooks without shuffling their code."""
    return F.unhex(
        F.sha2(F.concat_ws(":", F.length("language"), "language", "code_content"), 256)
    )


def plan_deduplicated_calls(inventory: DataFrame) -> DataFrame:
    """Map notebooks with the same language and source to one representative to send to the model."""
    requests = materialize(
        inventory.select(
            "notebook_id", "notebook_path", source_digest().alias("request")
        ),
        "digests",
    )
    duplicate_groups = (
        requests.groupBy("request")
        .agg(F.min("notebook_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    representative_id = F.coalesce("first_id", "notebook_id")
    return salted_join(
        requests, duplicate_groups, "request", spread_by="notebook_id"
    ).select(
        "notebook_id",
        "notebook_path",
        representative_id.alias("asked_id"),
        F.coalesce("copies", F.lit(1)).alias("sharing"),
        (representative_id == F.col("notebook_id")).alias("needs_call"),
    )


def _build_message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))
