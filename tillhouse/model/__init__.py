"""Dimensional model: four dimensions, sales and returns fact tables, and a bridge between them."""
