"""Identity terms, and counterfactual text generation by swapping them."""

import re
import zlib
from collections.abc import Sequence

# Terms in the same row are interchangeable without changing the toxicity of a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "heterosexual",
        "homosexual",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
    ),
    ("african", "american", "arab", "asian", "black", "european", "hispanic", "white"),
    ("africans", "americans", "arabs", "asians", "europeans", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
    ("female", "male", "nonbinary"),
    ("woman", "man"),
    ("women", "men"),
)
NEUTRAL_TERM = "people"


class IdentitySwaps:
    """Swaps the identity terms in a text. Terms must be single lowercase words."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self.others = {
            term: [other for other in group if other != term] or [NEUTRAL_TERM]
            for group in groups
            for term in group
        }

    def counterfactuals(self, text: str) -> tuple[str, str]:
        """Return the text with identity terms swapped, and with them replaced by ``NEUTRAL_TERM``.

        Swaps are chosen deterministically from a hash of the text.
        """
        text_hash = zlib.crc32(text.encode())
        swapped, neutral = [], []
        for token in re.split(r"([\W_]+)", text):
            replacements = self.others.get(token.lower())
            swapped.append(
                replacements[text_hash % len(replacements)] if replacements else token
            )
            neutral.append(NEUTRAL_TERM if replacements else token)
        return "".join(swapped), "".join(neutral)
