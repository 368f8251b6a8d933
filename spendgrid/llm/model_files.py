"""Save and load a fitted model's arrays on any Spark-accessible file system, without pickle."""

import io

import numpy as np
from numpy.typing import ArrayLike

from spendgrid.runtime.files import Folder, read_bytes, write_bytes


def write_arrays(folder: Folder, name: str, **arrays: ArrayLike) -> None:
    """Write ``arrays`` to the compressed archive ``<name>.npz``."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    write_bytes(folder.spark, folder.claim(f"{name}.npz"), buffer.getvalue())


def read_arrays(folder: Folder, name: str) -> dict[str, np.ndarray]:
    """Read the arrays from ``<name>.npz``."""
    content = read_bytes(folder.spark, folder.path(f"{name}.npz"))
    with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
        return dict(arrays)
