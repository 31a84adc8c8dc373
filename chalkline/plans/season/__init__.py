"""Jobs for the current season's schedule and manually maintained results sheets."""
