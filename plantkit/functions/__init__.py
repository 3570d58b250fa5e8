"""Column expressions: field formatting, date labels, numeric text and report labels."""
