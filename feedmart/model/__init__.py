"""Transformations from raw fetches to the star schema and other derived comic datasets."""
