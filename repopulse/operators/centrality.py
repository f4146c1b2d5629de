"""How central people are to the work across projects.

People and projects form a graph: a person is linked with every project to which
they contributed, by the number of their contributions. A score flows along the
links. Each person and project has 0.15 of its own and gets 85% of its
neighbours' scores, which each of them shares out by contributions. People who
work with others who connect many projects so score high.

People are never paired with each other. A step sums over the links of projects
and then over those of people; sums are partial before each shuffle, so a project
with very many people is no burden to one task. Each step joins all scores anew, so
the joins are merge joins: broadcasts would send every score through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.people import team_contributions
from repopulse.session import staged
from repopulse.sources.snapshot import StoredSnapshot, read_snapshot

OWN, PASSED_ON = 0.15, 0.85
#: Steps between two looks at how far the scores still move.
STEPS = 4


def central_people(links: DataFrame, accuracy: float = 0.0005) -> DataFrame:
    """People of ``links`` (person, project_id, weight) with projects, contributions and score.

    Scores are at most ``accuracy`` off the exact ones, relatively, and average 1
    over all people and projects. The loop works on the score per contribution.
    A step replaces it by a mean of those two links away, times 0.85 squared, plus
    a constant, so what is left to move is bounded by how far it moved last.
    """
    links = staged(links.where("weight > 0"), "links")

    def step(per_unit: DataFrame, of: str, to: str) -> DataFrame:
        flow = OWN + PASSED_ON * F.sum(F.col("weight") * F.col("per_unit"))
        return links.join(per_unit.hint("merge"), of).groupBy(to).agg((flow / F.sum("weight")).alias("per_unit"))

    left = PASSED_ON ** (2 * STEPS)
    people = staged(links.groupBy("person").agg((1 / F.sum("weight")).alias("per_unit")), "scores")
    while True:
        moved = people
        for _ in range(STEPS):
            moved = step(step(moved, "person", "project_id"), "project_id", "person")
        moved = staged(moved, "scores")
        change = F.max(F.abs(F.col("per_unit") - F.col("before")))
        before = people.withColumnRenamed("per_unit", "before")
        last = moved.join(before.hint("merge"), "person").agg(change.alias("change"), F.min("per_unit").alias("least")).first()
        people = moved
        if last.change is None or last.change * left / (1 - left) <= accuracy * last.least:
            break
    totals = links.groupBy("person").agg(F.count("*").alias("projects"), F.sum("weight").alias("contributions"))
    score = (F.col("per_unit") * F.col("contributions")).alias("score")
    return totals.join(people.hint("merge"), "person").select("person", "projects", "contributions", score)


def contribution_links(snapshot: StoredSnapshot) -> DataFrame:
    """(person, project_id, weight): commits, merge requests and issues of each person in each stored project."""
    weight = F.col("commits") + F.col("merge_requests") + F.col("issues")
    done = team_contributions(snapshot).where("person is not null")
    return done.select("person", "project_id", weight.alias("weight"))


def run_central_people(spark: SparkSession, root: str) -> DataFrame:
    return central_people(contribution_links(read_snapshot(spark, root)))
