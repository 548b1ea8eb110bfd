"""Convert equal-length vectors between Arrow and NumPy inside tasks, without row-by-row copies."""

import numpy as np
import pyarrow as pa

from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
