"""Helpers for building small shop datasets and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
