import pickletools
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle


def iter_pickle_imports(pickled: bytes) -> Iterator[str]:
    """Yield the names of the modules that unpickling would import."""
    memo, stack = [], []
    for opcode, arg, _ in pickletools.genops(pickled):
        if opcode.name == "STACK_GLOBAL":
            yield stack[-2]
        if opcode.name == "MEMOIZE":
            memo.append(stack[-1])
        elif opcode.name != "FRAME":
            stack.append(memo[arg] if opcode.name.endswith("BINGET") else arg)


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail if a pickled object requires importing ``wardflow``.

    Local workers can import it from the working directory, but cluster executors cannot.
    """
    original_dumps = cloudpickle.dumps

    def checked_dumps(*args) -> bytes:
        pickled = original_dumps(*args)
        assert not [
            name for name in iter_pickle_imports(pickled) if name.startswith("wardflow")
        ]
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", checked_dumps)
