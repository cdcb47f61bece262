"""Generate training data for an unlabelled corpus by injecting synthetic PII into its texts.

The corpus provides realistic background text. Each person is introduced once with a context cue and
then mentioned without one, just like places and products, so only the skip edges can distinguish
those mentions. Values of all other kinds also repeat; otherwise the skip edges would learn that
only names do. All names, numbers and keys here are synthetic.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from quarterbook.llm.entity_tagger import SPANS_SCHEMA
from quarterbook.llm.frames import bounded_sample, to_valid_utf8, with_arrow_columns

_GIVEN_NAMES = (
    """Ahmed Alice Anna Carlos Chen David Elena Emma Fatima Hans James Jane John Juan
Laura Maria Marie Mary Michael Olga Paul Peter Pierre Priya Robert Sarah Sofia Thomas
Yuki""".split()
)
_STREET_TYPES = ["Avenue", "Boulevard", "Drive", "Lane", "Road", "Street"]
_PERSON_INTRO_TEMPLATES = [
    "Mr. {} called yesterday.",
    "We spoke to Mrs. {} about it.",
    "Please ask Ms. {} for a copy.",
    "It was seen by Dr. {}.",
    "Prof. {} agreed.",
    "Dear {}, thank you for writing.",
    "My name is {}.",
    "Hello, my name is {} and I need help.",
    "Name: {}",
    "Kind regards, {}",
    "Yours sincerely, {}",
    "Frau {} ist hier.",
    "Herr {} kommt morgen.",
    "Madame {} arrive.",
    "Merci, Monsieur {}.",
    "La señora {} llamó.",
    "El señor {} espera.",
]
_GENERIC_MENTION_TEMPLATES = [
    "{} was late again.",
    "{} has changed a lot.",
    "We heard about {} last week.",
    "Everyone likes {}.",
    "The report on {} is ready.",
    "Then {}, as expected, came first.",
    "There is no news from {} yet.",
]
_GENERIC_NUMBER_FORMATS = [
    "#",
    "##",
    "###",
    "####",
    "####-##-##",
    "#.##",
    "#,###",
    "####-####",
]
_CONTEXT_TEMPLATES = {
    "address": ["I live at {}.", "Send it to {}, please.", "Address: {}", "{}"],
    "id_number": ["SSN: {}", "My number is {}.", "Use {} on the form.", "{}"],
    "local_phone": ["Call {} today.", "Tel: {}", "You can reach me on {}.", "{}"],
    "secret": [
        'token = "{}"',
        'password = "{}"',
        "api_key={}",
        "password: {}",
        "Bearer {}",
    ],
    None: ["It cost {} in all.", "See page {}.", "Order {} has shipped.", "{}"],
}
_DIGEST_TEMPLATES = [
    "commit {}",
    "sha1: {}",
    'checksum = "{}"',
    "Fixed in {}.",
    "/files/{}/",
]
# Matches PII-like keys and numbers already in the background text. Left unlabelled, they would act
# as negative examples that contradict the injected ones.
_PII_LOOKALIKE = re.compile(
    r"(?a)\b(?:(?=\w*\d)(?=\w*[A-Za-z])\w{13,}|\d{3}[-.]\d{2,3}[-.]\d{4})\b"
)


def inject_synthetic_mentions(
    docs: DataFrame, examples: int = 1000, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return labelled `text` and `spans` for at most `examples` documents with injected mentions.

    The result also includes `examples` fully synthetic rows with no background text.
    """
    sampled_docs = bounded_sample(docs.select(key, text), key, examples)
    backgrounds = sampled_docs.select(to_valid_utf8(text), xxhash64(key, text)).toDF(
        "text", "seed"
    )
    empty_docs = docs.sparkSession.range(examples, numPartitions=1).select(
        lit(""), "id"
    )

    def inject_batch(texts: pa.Array, seeds: pa.Array) -> list:
        rows = zip(
            texts.fill_null("").to_pylist(), map(random.Random, seeds.to_pylist())
        )
        return list(zip(*(_inject_into_text(*row) for row in rows)))

    inputs = [col("text"), col("seed")]
    schema = f"text string, spans {SPANS_SCHEMA}"
    return with_arrow_columns(
        backgrounds.union(empty_docs), inputs, inject_batch, schema
    ).drop("seed")


def _inject_into_text(background: str, rng: random.Random) -> tuple[str, list[dict]]:
    sentences = _generate_sentences(rng)
    rng.shuffle(sentences)
    background = _PII_LOOKALIKE.sub("", background)
    word_starts = [0, *(match.end() for match in re.finditer(r"\s+", background))]
    text, spans, cursor = "", [], 0
    insert_offsets = sorted(rng.choices(word_starts, k=len(sentences)))
    for offset, (template, value, kind) in zip(insert_offsets, sentences):
        prefix, suffix = template.split("{}")
        text = text + background[cursor:offset] + prefix
        cursor = offset
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + suffix + rng.choice(" \n")
    return text + background[cursor:], spans


def _generate_sentences(rng: random.Random) -> list[tuple[str, str, str | None]]:
    def fill_digits(pattern: str) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), pattern)

    def make_word() -> str:
        letter_sets = ["bcdfghjklmnprstvwz", "aeiou"] * 5
        return "".join(map(rng.choice, letter_sets))[: rng.randint(3, 10)].title()

    def make_mentions(name: str, kind: str | None) -> list[tuple]:
        variants = [name] * 6 + [name.upper()]
        templates = rng.sample(_GENERIC_MENTION_TEMPLATES, rng.randint(1, 3))
        return [(template, rng.choice(variants), kind) for template in templates]

    surname = make_word()
    given_name = rng.choice([make_word(), rng.choice(_GIVEN_NAMES)])
    person = rng.choice([surname, f"{given_name} {surname}", f"{given_name} {surname}"])
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    repeated_words = " ".join(
        [rng.choice([make_word(), make_word().upper()])] * rng.randint(2, 6)
    )
    house_number = rng.randint(1, 10 ** rng.randint(1, 4))
    values = {
        "address": f"{house_number} {make_word()} {rng.choice(_STREET_TYPES)}",
        "id_number": fill_digits("###-##-####"),
        "local_phone": fill_digits(rng.choice(["###-###-####", "###.###.####"])),
        "secret": fill_digits(
            "".join(rng.choices(alphabet, k=rng.randint(12, 48))) + "#"
        ),
        None: fill_digits(
            rng.choice([*_GENERIC_NUMBER_FORMATS, "#" * rng.randint(5, 24)])
        ),
    }
    return [
        (rng.choice(_PERSON_INTRO_TEMPLATES), person, "person"),
        *make_mentions(rng.choice([surname, person]), "person"),
        *make_mentions(make_word(), None),
        (rng.choice(_DIGEST_TEMPLATES), rng.randbytes(rng.randint(6, 32)).hex(), None),
        (rng.choice(["{}", "{}.", "{}!"]), repeated_words, None),
        *make_mentions(
            " ".join(make_word() for _ in range(rng.choice([2, 2, 3, 5]))), None
        ),
        *(
            (rng.choice(_CONTEXT_TEMPLATES[kind]), values[kind], kind)
            for kind in rng.sample(list(values), 3)
            for _ in range(rng.choice([1, 1, 2, 4]))
        ),
    ]
