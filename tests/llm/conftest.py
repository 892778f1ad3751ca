"""Task serialization check applied to every corpus operator test."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class _LibraryBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "editpulse"
        ), f"executors would need {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def task_code_is_self_contained(monkeypatch):
    """Check that tasks unpickle without editpulse, which local workers have but executors may not."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, task) -> bytes:
        serialized = original_dumps(serializer, task)
        # Large tasks are serialized twice, the second time as a Broadcast only executors can load.
        if not isinstance(task, Broadcast):
            _LibraryBlockingUnpickler(io.BytesIO(serialized)).load()
        return serialized

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
