"""The scoring rubric: categories, their order and their exported names.

A document gets one overall business-stability score and seven driver
scores, all on a -2..+2 scale.  The model replies with the seven drivers as
a list, so their order below is the position of each driver in that reply.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven business drivers, in the order the model lists them in a reply.
DRIVERS = (
    "macro",
    "supply_chain",
    "production_quality",
    "competence",
    "demand",
    "pricing_power",
    "strategy_execution",
)

# Review and report order: the overall score first, then the drivers.
CATEGORIES = ("stability",) + DRIVERS

SCALE_MIN = -2
SCALE_MAX = 2

# Norwegian names used by the review tool, in the order of CATEGORIES:
# the score CSV headers and the category names of the older review log.
NORWEGIAN_NAMES = {
    "stability": "Stabilitet",
    "macro": "Makroforhold",
    "supply_chain": "Forsyningskjede",
    "production_quality": "Produksjonskvalitet",
    "competence": "Kompetanse",
    "demand": "Etterspørselsmønstre",
    "pricing_power": "Prismakt",
    "strategy_execution": "Strategigjennomføring",
}

# The score CSV names the stability column differently on write.
STABILITY_CSV_HEADER = "Forretningsstabilitet"
PATH_CSV_HEADER = "Filnavn"

# Headers of the older comma-separated review log.
REVIEW_CSV_HEADERS = ("Filnavn", "Kategori", "Model_Score", "Human_Score", "Kommentar")

# Model tasks: one translation and two scoring calls per document.
TASKS = ("translate", "stability", "drivers")
SCORING_TASKS = ("stability", "drivers")

# Default folder and file name of the translated documents.
DOCUMENT_DIR = "transcripts"
DOCUMENT_LANG = "NO"


@dataclass(frozen=True)
class Rubric:
    """Names and scale of one scoring rubric; the defaults are the above."""

    drivers: tuple[str, ...] = DRIVERS
    scale_min: int = SCALE_MIN
    scale_max: int = SCALE_MAX

    @property
    def categories(self) -> tuple[str, ...]:
        return ("stability",) + self.drivers


DEFAULT_RUBRIC = Rubric()
