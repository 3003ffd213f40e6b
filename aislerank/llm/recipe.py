"""Operator configuration for the predefined queries and the corpus pipeline."""

from __future__ import annotations

from dataclasses import replace

from aislerank.llm.decontamination import LeakSettings
from aislerank.llm.mixing import Mixture

SHARD_COUNT = 24
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Minimum fraction of a document's words that must be in a single language.
MIN_LANGUAGE_SCORE = 0.5

# Increasing the radius by four bits would find 0.8% more of the edited copies at twice the cost.
LEAK_SETTINGS = LeakSettings(radius=11)

# Source IDs for each domain. Unlisted sources are assigned to the "unknown" domain.
_DOMAIN_SOURCES = {"web": range(10), "books": range(10, 16), "wiki": range(16, 20)}
_DOMAIN_WEIGHTS = {"web": 50.0, "books": 25.0, "wiki": 25.0}
_LANGUAGE_WEIGHTS = {"en": 40.0, "de": 20.0, "es": 20.0, "fr": 20.0}

# Match the corpus token count while downweighting web and English text, in at most three epochs.
MIXTURE = Mixture(
    domains={
        f"src{n}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        **{(domain,): weight for domain, weight in _DOMAIN_WEIGHTS.items()},
        **{
            (d, lang): w
            for d in _DOMAIN_WEIGHTS
            for lang, w in _LANGUAGE_WEIGHTS.items()
        },
    },
    max_epochs=3,
)

# A stored corpus has one copy of each document, so it can only approach the weights by downsampling.
STORED_MIXTURE = replace(MIXTURE, corpus_share=0.8, max_epochs=1)

# One in every N rows is used as an anchor for hard negative mining.
ANCHOR_STRIDE = 100

# URL filter rules as (host, path, verdict) tuples.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Seed keywords that identify unwanted sites by URL. The classifier learns further terms from them.
BLOCKED_KEYWORDS = (
    "ads adult bet bets betting casino escort gambling pills poker porn spam viagra warez xxx"
).split()
