"""Test suite for larder."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
