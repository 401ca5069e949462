import numpy as np
import pytest
from topicloom.operators.encoders import TransformerEncoder

tokenizers = pytest.importorskip("tokenizers")


def test_raises_when_model_file_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        TransformerEncoder(spark, str(tmp_path))
