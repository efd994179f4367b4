"""Business reports over the dimension and fact tables.

Reports on the joined model follow inner join semantics: every pair of rows with the same id counts. Key
uniqueness is not enforced, so the reports pre-aggregate both sides by id to avoid join fan-out.
"""
