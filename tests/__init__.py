"""Test suite for fallow."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
