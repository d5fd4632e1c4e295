"""Native Spark column expressions for tokenization, field parsing, snippets and sort orders."""
