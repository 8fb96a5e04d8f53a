"""Column expressions for names, dates, amounts, links, pages and similarity."""
