"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from zoneplan.llm.batches import (
    SLICE_BYTES,
    map_texts,
    slice_by_size,
    struct_array,
    expand_struct,
)
from zoneplan.llm.piece_model import PieceModel
from zoneplan.llm.transducer import Decoder, Encoder


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each text in ``docs``, adding the piece_ids, n_pieces and lossless columns.

    lossless is true if the ids decode to the original text. The round trip fails if normalisation
    changes the text, a character is out of vocabulary, or the text contains the space marker
    U+2581. Null and empty texts produce no pieces. Rows are encoded independently and without
    truncation, so duplicates and nulls do not affect other rows. Existing columns with these names
    are overwritten. Empty input returns an empty DataFrame.
    """
    encode, decode = Encoder(model), Decoder(model)

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return struct_array(
            piece_ids=ids,
            n_pieces=ids.value_lengths(),
            lossless=pc.equal(decode(ids), texts),
        )

    output_schema = "piece_ids ARRAY<INT>, n_pieces INT, lossless BOOLEAN"
    return expand_struct(docs, map_texts("text", encode_slice, output_schema))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the piece_ids of ``df`` into a text column, overwriting any existing one.

    Control pieces and null lists decode to an empty string. Null and out-of-vocabulary ids map to
    the unknown piece, and invalid UTF-8 bytes become U+FFFD. Lists are decoded independently and
    without truncation, so duplicates have no effect. Empty input returns an empty DataFrame.
    """
    decode = Decoder(model)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield decode(batch[chunk])

    return df.withColumn("text", decode_batches("piece_ids"))
