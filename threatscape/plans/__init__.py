"""Composed jobs: dataset build, dashboard views, model training and scoring."""
