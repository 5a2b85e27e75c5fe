import numpy as np
import pytest

from crawlbase.llm import token_files


def test_ids_beyond_16_bits_are_refused(spark, tmp_path):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    with pytest.raises(Exception, match="16 bits"):
        token_files.tokenize(docs, lambda: lambda text: np.array([70_000], np.uint32).tobytes(), 1, str(tmp_path / "ids"))
