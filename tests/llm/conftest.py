import os

import pytest
import sentencepiece
import tokenizers

from starsift.llm import presets
from starsift.llm.tables import read_table
from starsift.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def pieces(tokenizer_dir):
    return read_vocabulary(presets.QUALITY_VOCABULARY, tokenizer_dir)


@pytest.fixture(scope="session")
def byte_pairs(tokenizer_dir):
    return read_vocabulary(presets.TRAINING_VOCABULARY, tokenizer_dir)


@pytest.fixture(scope="session")
def piece_library(pieces):
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.content)


@pytest.fixture(scope="session")
def byte_pair_ids(byte_pairs):
    """Return a reference BPE encoder that calls ``tokenizers`` directly on the full text."""
    tokenizer = tokenizers.Tokenizer.from_buffer(byte_pairs.content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_documents(spark, data_dir):
    return read_table(spark, data_dir, "documents").collect()
