"""End-to-end jobs. Each processes its inputs and writes named tables to an output folder."""
