"""Fixtures for the corpus operator tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm.byte_bpe import ByteBpe
from larder.llm.queries import BPE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE
from larder.session import overriding


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with overriding(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="package")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="package")
def bpe(tokenizer_dir: Path) -> ByteBpe:
    return ByteBpe.from_file(tokenizer_dir / BPE_TOKENIZER_FILE)


@pytest.fixture
def library_bpe(tokenizer_dir: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / BPE_TOKENIZER_FILE))


@pytest.fixture(scope="package")
def library_pieces(tokenizer_dir: Path) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(tokenizer_dir / SENTENCEPIECE_MODEL_FILE)
    )
