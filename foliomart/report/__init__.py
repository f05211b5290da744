"""The three-page report: fact table measures, grouped and sliced by dimension attributes."""
