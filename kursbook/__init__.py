"""kursbook: a Spark engine for income earned in a foreign currency.

Loads income ledgers and official exchange-rate documents, keeps a type-2
change history of every receipt, converts income to roubles with exact
decimal arithmetic, books positive exchange gains and totals income per
taxpayer and quarter.  Everything is expressed as DataFrame plans so that
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
