"""Test suite for tillstream."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
