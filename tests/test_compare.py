"""The comparison that other tests rely on must tell wrong values apart."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows


@pytest.mark.parametrize("wrong", [21.0, 20.1, 20.001, None])
def test_other_values_are_not_equal(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 20.0)], [("a", wrong)])


def test_only_named_digits_may_differ_by_one_unit():
    assert_same_rows([("a", 1.23)], [("a", 1.24)], digits=2)
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.23)], [("a", 1.25)], digits=2)
