"""Ready-to-run jobs: each takes a SparkSession and the folder of landed tables.

A data folder holds one Parquet dataset per table (`municipios`,
`clima_diario_bruto`, `clima_horario_bruto`, `respostas_api`,
`marcador_coleta`). Each job returns a DataFrame; nothing is collected.
"""
