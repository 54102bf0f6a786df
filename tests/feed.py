"""Streaming test harness: publish messages to a file-based topic and run a restartable stream over it."""

from pathlib import Path

from ledgerwind.sources.topics import FolderTopic
from ledgerwind.streaming.runner import await_queries
from tests.rows import MESSAGE_SCHEMA, parse_timestamp, make_arrow_table, write


class StreamHarness:
    def __init__(self, spark, base_dir: Path):
        (base_dir / "topic").mkdir()
        self.spark = spark
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self._sent = 0

    def send(self, *payloads: str | None, at: str = "2020-01-01T00:00") -> None:
        """Publish messages as a single file. Message IDs start at 1 and increment across calls."""
        messages = [
            (message_id, parse_timestamp(at), payload)
            for message_id, payload in enumerate(payloads, self._sent + 1)
        ]
        self._sent += len(payloads)
        write(make_arrow_table(messages, MESSAGE_SCHEMA), Path(self.topic.path))

    def run(self, start_stream, *inputs, **options) -> None:
        """Run a stream from its checkpoint until all available messages are processed."""
        await_queries(
            start_stream(
                self.spark,
                self.topic,
                *inputs,
                self.output,
                self.checkpoint,
                interval=None,
                **options,
            )
        )

    def forget_last_commit(self) -> None:
        """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.checkpoint).rglob("commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
