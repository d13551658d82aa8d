"""Small synthetic corpora shared across tests."""

import random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from landloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from landloom.llm.tokenizing import resolve_tokenizer_path
from tests.support import frame

BYTE_BPE = resolve_tokenizer_path(BYTE_TOKENIZER)
WORD_BPE = resolve_tokenizer_path(WORD_TOKENIZER)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "One  two  three \n\nfour 　 five\x0b six\x1f seven\u0085 .",
    "It's, isn't it? 3.14; é. ΟΔΟΣ. İstanbul: 中文，字 🙂🙂 ... !",
    "a <|endoftext|> b<|endoftext|>. <|startoftext|>",
    "nul\x00 inside\x00",
    "z" * 3000,
]

# Two words that have the same polynomial hash modulo 2 ** 64.
COLLIDING_WORDS = ["aaafgdaacadabaaaaa", "cegaaaacaaaaabacfc"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """bucket bytes context count digest draw item length n_shingles offset rank rate row
    salt score size spans start weight kept removed is_query block cell a.b
    leaf tree position serial gram component class_id whitened deviation""".split()


def generate_text(seed, n_words):
    """Generate words from random syllables. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = "ka lo mi ré sun tor vel ßa nu pe zi ohn".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text) pairs, adding columns with conflicting names."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).repartition(3)
    )


def embeddings(spark, rows, element_type="float"):
    df = frame(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return with_conflicting_columns(df.repartition(3))


def encode_texts(tokenizer_path, texts):
    """Encode each text with a single direct call to the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [tokenizer.encode(text or "", add_special_tokens=False) for text in texts]
