import pyarrow as pa

from corvid.llm import batches


class Counted:
    """A column that notes how many values are asked for at once."""

    def __init__(self, column, asked):
        self.column, self.asked = column, asked

    def __len__(self):
        return len(self.column)

    def slice(self, start, n):
        return Counted(self.column.slice(start, n), self.asked)

    def to_pylist(self):
        self.asked.append(len(self.column))
        return self.column.to_pylist()


def test_texts_come_a_few_at_a_time_and_in_order():
    texts, asked = [None if i % 7 == 0 else f"text {i}" for i in range(1000)], []
    assert [*batches.texts_of(Counted(pa.array(texts), asked))] == texts
    assert max(asked) == batches.TEXTS_AT_ONCE and sum(asked) == 1000
    assert [*batches.texts_of(pa.array([], pa.string()))] == []
