"""Tests that bound the shuffle volume of expensive queries. All test data is synthetic."""
