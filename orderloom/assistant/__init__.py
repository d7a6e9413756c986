"""Ad-hoc SQL: a read-only console, execution of LLM-generated SQL, and text-to-SQL translation."""
